-- uses: unique_mails, usable_test
SELECT 'mail' AS origin, mail_id AS id, search_text,
    regexp_extract_all(body_text, 'https?://[^\t-\r\x1c-\x1f\x85\p{Z}<>"{}|\\^`\[\]]+') AS links
FROM unique_mails
UNION ALL
SELECT 'text', text_id, lower(' ' || text), [] FROM usable_test

SELECT DISTINCT ON (mail_id) *, lower(coalesce(subject, '') || ' ' || body_text) AS search_text
FROM mails

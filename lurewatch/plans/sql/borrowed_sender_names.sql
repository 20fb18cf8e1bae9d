-- uses: scored_mails
WITH named AS (
    SELECT lower(trim(regexp_extract(sender, '(?s)^(.*)<[^<>]*>', 1), ' "')) AS sender_name,
        sender_domain AS usual_domain, count(*) AS usual_count
    FROM scored_mails WHERE sender_domain IS NOT NULL GROUP BY ALL
), known AS (
    SELECT * FROM named WHERE usual_count >= 3 AND length(sender_name) >= 6
    QUALIFY row_number() OVER (PARTITION BY sender_name ORDER BY usual_count DESC, usual_domain) = 1
)
SELECT mail_id, sender_name, usual_domain, usual_count, sender_domain, score
FROM scored_mails JOIN known ON contains(search_text, sender_name)
WHERE sender_domain IS DISTINCT FROM usual_domain

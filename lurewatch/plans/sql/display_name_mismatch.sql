-- uses: scored_mails
WITH named AS (
    SELECT mail_id, sender_domain, score,
        lower(trim(regexp_extract(sender, '(?s)^(.*)<[^<>]*>', 1), ' "')) AS display_name,
        count(*) OVER (PARTITION BY display_name, sender_domain) AS domain_count
    FROM scored_mails WHERE sender_address IS NOT NULL AND display_name != ''
)
SELECT mail_id, display_name, sender_domain,
    first(sender_domain) OVER commonest AS usual_domain,
    first(domain_count) OVER commonest AS usual_count, domain_count, score
FROM named
WINDOW commonest AS (PARTITION BY display_name ORDER BY domain_count DESC, sender_domain)
QUALIFY sender_domain != usual_domain

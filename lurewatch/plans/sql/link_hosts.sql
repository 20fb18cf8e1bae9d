-- uses: scored_mails, mail_links
SELECT host, count(*) AS link_count,
    count(*) FILTER (len([t FOR t IN terms IF contains(lower(url), t)]) > 0) AS suspicious_count,
    count(DISTINCT mail_id) AS mail_count,
    count(DISTINCT mail_id) FILTER (score >= 70) AS high_count,
    count(DISTINCT sender_address) AS sender_count,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM mail_links JOIN scored_mails USING (mail_id) JOIN factor_rules ON factor = 'payload_links'
WHERE host IS NOT NULL GROUP BY host

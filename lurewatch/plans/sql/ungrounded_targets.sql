-- uses: scanned_mails, mail_links
WITH audited AS (
    SELECT mail_id, search_text, [t FOR t IN payload_targets IF t != ''] AS targets
    FROM scanned_mails JOIN graphs USING (origin, id) WHERE graph_source = 'model'
)
SELECT mail_id, 'invented' AS finding, target
FROM (SELECT *, unnest(targets) AS target FROM audited)
WHERE NOT contains(search_text, lower(target))
UNION
SELECT mail_id, 'missed', url FROM audited JOIN mail_links USING (mail_id)
WHERE len([t FOR t IN targets IF contains(lower(url), lower(t))]) = 0

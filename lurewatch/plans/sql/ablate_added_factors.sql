-- uses: graph_factors, sender_domain_mismatch, merge_verdicts
WITH added AS (
    SELECT ['reply_mismatch', 'return_mismatch', 'active_attachment'] AS names,
        [20, 10, 15] AS weights
), parts AS (
    SELECT id AS mail_id, factor, weight, fired FROM graph_factors WHERE origin = 'mail'
    UNION ALL
    SELECT mail_id, unnest(names), unnest(weights), unnest([reply_mismatch, return_mismatch,
        len([a FOR a IN attachments IF regexp_matches(
            lower(a.filename), '\.(bat|exe|htm|html|iso|js|lnk|scr|svg|vbs)$')]) > 0])
    FROM unique_mails JOIN sender_domain_mismatch USING (mail_id), added
    UNION ALL
    SELECT mail_id, 'none', 0, false FROM unique_mails
), judged AS (
    SELECT mail_id, factor AS removed,
        sum(if(fired, weight, 0)) OVER (PARTITION BY mail_id) AS score,
        score - if(fired, weight, 0) > 50 AS flagged
    FROM parts
), removals AS (
    SELECT 'none' AS removed
    UNION ALL SELECT factor FROM factor_rules
    UNION ALL SELECT unnest(names) FROM added
)
SELECT removed,
    count(*) FILTER (label = 1 AND flagged) AS tp,
    count(*) FILTER (label = 0 AND flagged) AS fp,
    count(*) FILTER (label = 1 AND NOT flagged) AS fn,
    count(*) FILTER (label = 0 AND NOT flagged) AS tn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    count(*) FILTER (flagged != (score > 50)) AS changed_count
FROM removals LEFT JOIN (judged JOIN merge_verdicts USING (mail_id)) USING (removed)
GROUP BY removed

-- uses: risk_score, merge_verdicts
WITH judged AS (
    SELECT 'none' AS removed, mail_id, score, score > 50 AS flagged FROM risk_score
    UNION ALL
    SELECT factor, mail_id, score, score - if(fired, weight, 0) > 50
    FROM risk_score JOIN graph_factors ON origin = 'mail' AND id = mail_id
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
FROM (SELECT 'none' AS removed UNION ALL SELECT factor FROM factor_rules)
LEFT JOIN (judged JOIN merge_verdicts USING (mail_id)) USING (removed)
GROUP BY removed

-- uses: risk_score, merge_verdicts
SELECT threshold, count(*) FILTER (flagged) AS flagged_count,
    count(*) FILTER (label = 1 AND flagged) AS tp,
    count(*) FILTER (label = 0 AND flagged) AS fp,
    count(*) FILTER (label = 1 AND NOT flagged) AS fn,
    count(*) FILTER (label = 0 AND NOT flagged) AS tn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS is_best
FROM (
    SELECT threshold::INTEGER AS threshold, label, score > threshold AS flagged
    FROM generate_series(0, 100, 5) AS steps(threshold)
    LEFT JOIN (risk_score LEFT JOIN merge_verdicts USING (mail_id)) ON true
) GROUP BY threshold

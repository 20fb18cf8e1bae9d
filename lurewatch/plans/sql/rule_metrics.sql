-- uses: rule_predictions
SELECT run_mode, count(label) AS support,
    count(*) FILTER (label = 1 AND flagged) AS tp,
    count(*) FILTER (label = 0 AND flagged) AS fp,
    count(*) FILTER (label = 1 AND NOT flagged) AS fn,
    count(*) FILTER (label = 0 AND NOT flagged) AS tn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (
    SELECT run_mode, label, if(run_mode = 'offline', offline_score, score) > 50 AS flagged
    FROM (VALUES ('with_model'), ('offline')) AS modes(run_mode) LEFT JOIN rule_predictions ON true
) GROUP BY run_mode

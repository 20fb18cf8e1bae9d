-- uses: rule_predictions
SELECT subtype, min(text_id) AS first_text_id, count(*) AS support,
    count(*) FILTER (label = 1 AND flagged) AS tp,
    count(*) FILTER (label = 0 AND flagged) AS fp,
    count(*) FILTER (label = 1 AND NOT flagged) AS fn,
    count(*) FILTER (label = 0 AND NOT flagged) AS tn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (SELECT text_id, pred_label = 1 AS flagged FROM rule_predictions)
JOIN usable_test USING (text_id)
WHERE subtype IS NOT NULL GROUP BY subtype HAVING count(DISTINCT label) = 2

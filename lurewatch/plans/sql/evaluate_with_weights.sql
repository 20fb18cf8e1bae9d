-- uses: rule_predictions, graph_factors, first_answers, usable_profiles
WITH judged AS (
    SELECT profile, text_id, t.label, subtype, pred_label,
        (sum(p.weight * fired::INTEGER) > 50)::INTEGER AS guess
    FROM usable_test t
    JOIN rule_predictions USING (text_id)
    LEFT JOIN first_answers ON mail_id = text_id
    JOIN graph_factors f ON f.origin = if(graph_source = 'model', 'reply', 'text')
        AND f.id = if(graph_source = 'model', response_id, text_id)
    JOIN usable_profiles p USING (factor)
    GROUP BY profile, text_id, t.label, subtype, pred_label
)
SELECT profile, section, subtype, count(*) AS support,
    count(*) FILTER (label = 1 AND guess = 1) AS tp,
    count(*) FILTER (label = 0 AND guess = 1) AS fp,
    count(*) FILTER (label = 1 AND guess = 0) AS fn,
    count(*) FILTER (label = 0 AND guess = 0) AS tn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    count(*) FILTER (guess != pred_label) AS changed_count
FROM (
    SELECT 'rules' AS section, * REPLACE ('(all)' AS subtype) FROM judged
    UNION ALL
    SELECT 'subtype', * FROM judged WHERE subtype IS NOT NULL
)
GROUP BY profile, section, subtype
HAVING section = 'rules' OR count(DISTINCT label) = 2

-- uses: graph_scores, first_answers
SELECT text_id, label, if(by_model.id IS NULL, 'heuristic', 'model') AS graph_source,
    coalesce(by_model.score, offline.score) AS score,
    coalesce(by_model.score, offline.score) / 100 AS probability,
    (probability > 0.5)::INTEGER AS pred_label, offline.score AS offline_score
FROM usable_test
JOIN graph_scores offline ON offline.origin = 'text' AND offline.id = text_id
LEFT JOIN first_answers ON mail_id = text_id
LEFT JOIN graph_scores by_model ON by_model.origin = 'reply' AND by_model.id = response_id

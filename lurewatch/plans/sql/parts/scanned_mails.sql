-- uses: graph_scores, first_answers
SELECT m.*, s.*, a.response_id, a.responded_at, a.model_name,
    CASE s.origin WHEN 'reply' THEN 'model' ELSE 'heuristic' END AS graph_source
FROM unique_mails m
LEFT JOIN first_answers a USING (mail_id)
JOIN graph_scores s ON s.origin = if(a.status = 'valid', 'reply', 'mail')
    AND s.id = if(a.status = 'valid', a.response_id, m.mail_id)

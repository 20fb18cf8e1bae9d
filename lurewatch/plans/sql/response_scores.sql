-- uses: graph_scores
SELECT response_id, mail_id, s.* EXCLUDE (origin, id)
FROM calls JOIN graph_scores s ON origin = 'reply' AND id = response_id

-- uses: graph_scores
SELECT id AS mail_id, * EXCLUDE (origin, id, score, band) FROM graph_scores WHERE origin = 'mail'

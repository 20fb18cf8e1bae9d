-- uses: graph_scores
SELECT id AS mail_id, score, band FROM graph_scores WHERE origin = 'mail'

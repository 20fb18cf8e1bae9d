-- uses: scanned_mails, risk_score
SELECT mail_id, r.score AS provisional_score, graph_source, m.score, m.band,
    if(graph_source = 'model', responded_at, received_at) AS scored_at,
    m.score >= 70 AND r.score < 70 AS escalated
FROM scanned_mails m JOIN risk_score r USING (mail_id)

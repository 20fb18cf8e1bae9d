-- uses: scanned_mails
SELECT mail_id, factor_no, factor, weight, if(fired, weight, 0) AS contribution,
    if(fired, 'TRIGGERED', 'not triggered') AS status, score
FROM scanned_mails JOIN graph_factors USING (origin, id)

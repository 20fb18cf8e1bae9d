-- uses: risk_factors, risk_score, merge_verdicts
SELECT f.* EXCLUDE (mail_id), score, count(*) AS mail_count,
    count(*) / (SELECT count(*) FROM unique_mails) AS mail_share,
    count(label) AS labelled_count, avg(label) AS phishing_share
FROM risk_factors f JOIN risk_score USING (mail_id) LEFT JOIN merge_verdicts USING (mail_id)
GROUP BY 1, 2, 3, 4, 5, 6

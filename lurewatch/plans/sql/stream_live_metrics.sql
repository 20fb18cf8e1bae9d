-- uses: risk_score, merge_verdicts
SELECT band, count(*) FILTER (label = 1) AS phishing_count,
    count(*) FILTER (label = 0) AS legitimate_count, avg(label) AS phishing_share
FROM risk_score JOIN merge_verdicts USING (mail_id) GROUP BY band

-- uses: risk_score
SELECT band, count(*) AS mail_count, count(first_at) AS reviewed_count,
    count(*) FILTER (labels[1] IS DISTINCT FROM labels[-1]) AS revised_count,
    avg(epoch_us(first_at) - epoch_us(received_at)) / 3600000000 AS mean_wait_hours
FROM unique_mails JOIN risk_score USING (mail_id)
LEFT JOIN (
    SELECT mail_id, min(decided_at) AS first_at,
        list(label ORDER BY decided_at, verdict_id) AS labels
    FROM verdicts GROUP BY mail_id
) USING (mail_id)
GROUP BY band

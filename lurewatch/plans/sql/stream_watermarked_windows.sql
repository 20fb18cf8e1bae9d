-- uses: risk_score
WITH delivered AS (
    SELECT batch_no, mail_id, score, band, epoch_us(received_at) AS received,
        floor(epoch(received_at) / 3600)::BIGINT * 3600 AS start
    FROM mail_arrivals JOIN unique_mails USING (mail_id) JOIN risk_score USING (mail_id)
), counted AS (
    SELECT DISTINCT mail_id, start, band, score
    FROM delivered d
    WHERE NOT EXISTS (
        SELECT 1 FROM delivered e
        WHERE e.batch_no < d.batch_no AND e.received >= (d.start + 7 * 3600) * 1000000
    )
)
SELECT to_timestamp(start) AS window_start, band, count(*) AS mail_count,
    sum(score)::BIGINT AS score_sum,
    (start + 7 * 3600) * 1000000 <= (SELECT max(received) FROM delivered) AS closed
FROM counted GROUP BY start, band

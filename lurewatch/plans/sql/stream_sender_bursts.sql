-- uses: scored_mails
WITH gaps AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at))
        OVER (PARTITION BY sender_address ORDER BY received_at, mail_id) AS gap
    FROM scored_mails WHERE sender_address IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 600000000)
        OVER (PARTITION BY sender_address ORDER BY received_at, mail_id) AS burst
    FROM gaps
)
SELECT sender_address, min(received_at) AS burst_start, max(received_at) AS burst_end,
    count(*) AS mail_count, count(DISTINCT mailbox_id) AS mailbox_count,
    count(*) FILTER (score >= 70) AS high_count, max(score) AS max_score
FROM numbered GROUP BY sender_address, burst HAVING count(*) >= 3

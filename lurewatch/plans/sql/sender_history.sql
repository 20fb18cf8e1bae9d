-- uses: scored_mails
SELECT mail_id, sender_address, score,
    count(*) OVER last_week AS prior_count,
    count(*) FILTER (score >= 70) OVER last_week AS prior_high,
    avg(score) OVER last_week AS prior_mean_score,
    max(received_at) OVER (PARTITION BY sender_address ORDER BY epoch_us(received_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_at,
    received_at = min(received_at) OVER (PARTITION BY sender_address, mailbox_id) AS first_contact
FROM scored_mails WHERE sender_address IS NOT NULL
WINDOW last_week AS (PARTITION BY sender_address ORDER BY epoch_us(received_at)
    RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING)

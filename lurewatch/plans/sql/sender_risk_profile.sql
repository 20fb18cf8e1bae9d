-- uses: scored_mails
SELECT sender_address, count(*) AS mail_count, count(DISTINCT mailbox_id) AS mailbox_count,
    count(*) FILTER (score >= 70) AS high_count, count(*) FILTER (reply_mismatch) AS mismatch_count,
    avg(score) AS mean_score, median(score)::DOUBLE AS median_score,
    first(mail_id ORDER BY score DESC, received_at DESC, mail_id) AS riskiest_mail_id,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM scored_mails WHERE sender_address IS NOT NULL GROUP BY sender_address

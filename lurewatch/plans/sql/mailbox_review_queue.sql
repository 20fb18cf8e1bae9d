-- uses: scanned_mails, merge_verdicts
SELECT mailbox_id,
    (row_number() OVER (PARTITION BY mailbox_id ORDER BY score DESC, received_at DESC, mail_id)
    )::INTEGER AS queue_rank,
    mail_id, received_at, score, band, count(*) OVER (PARTITION BY mailbox_id) AS waiting_count
FROM scanned_mails ANTI JOIN merge_verdicts USING (mail_id)
WHERE score > 0 QUALIFY queue_rank <= 10

-- uses: scored_mails
WITH RECURSIVE risky AS (
    SELECT mail_id, sender_address, received_at, score, epoch_us(received_at) AS micros,
        coalesce(sender_address, mail_id::VARCHAR) AS source
    FROM scored_mails WHERE score >= 70
), alerts(source, raised) AS (
    SELECT source, min(micros) FROM risky GROUP BY source
    UNION ALL
    SELECT source, min(micros) FROM alerts JOIN risky USING (source)
    WHERE micros >= raised + 3600000000 GROUP BY source
)
SELECT first(mail_id ORDER BY micros, mail_id) AS mail_id, sender_address,
    min(received_at) AS received_at, first(score ORDER BY micros, mail_id) AS score,
    count(*) - 1 AS suppressed
FROM alerts JOIN risky USING (source)
WHERE micros >= raised AND micros < raised + 3600000000 GROUP BY source, sender_address, raised

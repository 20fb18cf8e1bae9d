-- uses: scanned_mails
WITH days AS (
    SELECT timezone('UTC', received_at)::DATE AS mail_day, count(*) AS mail_count,
        count(*) FILTER (band = 'HIGH') AS high_count,
        count(*) FILTER (band = 'MEDIUM') AS medium_count,
        count(*) FILTER (band = 'LOW') AS low_count,
        count(*) FILTER (band = 'MINIMAL') AS minimal_count,
        count(*) FILTER (graph_source = 'model') AS model_count, avg(score) AS mean_score,
        count(DISTINCT mailbox_id) FILTER (band = 'HIGH') AS exposed_mailboxes
    FROM scanned_mails GROUP BY 1
)
SELECT *, (SELECT sum(high_count) / sum(mail_count) FROM days week
           WHERE week.mail_day BETWEEN days.mail_day - 6 AND days.mail_day) AS high_share_7d
FROM days

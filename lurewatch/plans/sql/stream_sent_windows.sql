-- uses: risk_score, mail_sent_time
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS window_start,
    count(*) FILTER (delay_seconds <= 3600 AND band = 'HIGH') AS high_count,
    count(*) FILTER (delay_seconds <= 3600 AND band = 'MEDIUM') AS medium_count,
    count(*) FILTER (delay_seconds <= 3600 AND band = 'LOW') AS low_count,
    count(*) FILTER (delay_seconds <= 3600 AND band = 'MINIMAL') AS minimal_count,
    count(*) FILTER (delay_seconds > 3600) AS late_count
FROM mail_sent_time JOIN risk_score USING (mail_id) WHERE delay_seconds >= 0 GROUP BY 1

-- uses: risk_score, mail_links
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS window_start, band,
    count(*) AS mail_count, sum(score)::BIGINT AS score_sum,
    count(*) FILTER (mail_id IN (SELECT mail_id FROM mail_links)) AS with_links
FROM unique_mails JOIN risk_score USING (mail_id) GROUP BY 1, 2

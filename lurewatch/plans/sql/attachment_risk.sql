-- uses: risk_score
WITH per_mail AS (
    SELECT mail_id, score,
        coalesce(nullif(lower(regexp_extract(a.filename, '\.([^.]*)$', 1)), ''), '(none)')
            AS extension,
        coalesce(lower(a.mime_type), '(unknown)') AS mime_type,
        count(*) AS n, count(*) FILTER (a.filename LIKE '%.%.%') AS dotted
    FROM (SELECT mail_id, unnest(attachments) AS a FROM unique_mails)
    JOIN risk_score USING (mail_id)
    WHERE a.filename IS NOT NULL GROUP BY ALL
)
SELECT extension, mime_type, sum(n)::BIGINT AS attachment_count,
    sum(dotted)::BIGINT AS multi_dot_count, count(*) AS mail_count,
    count(*) FILTER (score >= 70) AS high_count, avg(score) AS mean_score
FROM per_mail GROUP BY extension, mime_type

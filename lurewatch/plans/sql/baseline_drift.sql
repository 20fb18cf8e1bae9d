-- uses: baseline_vocabulary, unique_mails
WITH dated AS (
    SELECT *, date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS week_start
    FROM unique_mails
), mailed AS (
    SELECT week_start, mail_id, token, coalesce(term, '') AS bucket
    FROM (SELECT *, unnest(regexp_extract_all(search_text, '[\p{L}\p{N}_]{2,}')) AS token FROM dated)
    LEFT JOIN baseline_vocabulary ON term = token
), trained AS (
    SELECT coalesce(term, '') AS bucket, count(*) / sum(count(*)) OVER () AS share
    FROM (
        SELECT unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS token
        FROM usable_train
    )
    LEFT JOIN baseline_vocabulary ON term = token GROUP BY 1
), weeks AS (
    SELECT week_start, count(DISTINCT mail_id) AS mail_count,
        mail_count - count(DISTINCT mail_id) FILTER (bucket != '') AS blind_count,
        count(token) AS token_count,
        count(*) FILTER (bucket = '') / nullif(token_count, 0) AS unknown_share
    FROM dated LEFT JOIN mailed USING (week_start, mail_id) GROUP BY week_start
), shares AS (
    SELECT *, sum(share) OVER (PARTITION BY week_start, bucket) / 2 AS mean
    FROM (
        SELECT week_start, bucket, count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS share
        FROM mailed GROUP BY 1, 2
        UNION ALL
        SELECT week_start, bucket, share FROM weeks, trained WHERE token_count > 0
    )
)
SELECT *,
    (SELECT sum(share * log2(share / mean)) / 2 FROM shares s WHERE s.week_start = w.week_start)
        AS divergence,
    (SELECT token FROM mailed m WHERE m.week_start = w.week_start AND bucket = ''
     GROUP BY token ORDER BY count(DISTINCT mail_id) DESC, token LIMIT 1) AS top_unknown
FROM weeks w

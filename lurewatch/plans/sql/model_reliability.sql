-- uses: calls
SELECT timezone('UTC', responded_at)::DATE AS call_day,
    coalesce(model_name, '(unknown)') AS model_name,
    count(*) AS call_count,
    count(*) FILTER (attempt > 1) AS retry_count,
    count(error_code) AS failed_count,
    count(*) FILTER (status = 'valid') AS valid_count,
    count(*) FILTER (status != 'valid') AS invalid_count,
    valid_count / call_count AS valid_share,
    avg(latency_ms) FILTER (error_code IS NULL) AS mean_latency_ms
FROM calls GROUP BY 1, 2

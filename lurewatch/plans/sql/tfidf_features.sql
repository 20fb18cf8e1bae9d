-- uses: baseline_vocabulary, usable_test
WITH counted AS (
    SELECT dataset, text_id, term, count(*)::INTEGER AS term_count, count(*) * idf AS raw
    FROM (
        SELECT dataset, text_id,
            unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term
        FROM (SELECT 'train' AS dataset, * FROM usable_train
              UNION ALL SELECT 'test', * FROM usable_test)
    ) JOIN baseline_vocabulary USING (term)
    GROUP BY dataset, text_id, term, idf
)
SELECT * EXCLUDE (raw), raw / sqrt(sum(raw * raw) OVER (PARTITION BY dataset, text_id)) AS weight
FROM counted

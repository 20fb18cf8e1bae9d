-- uses: usable_train
SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term))::INTEGER AS term_rank,
    count(*) AS occurrences, count(DISTINCT text_id) AS doc_count,
    ln((1 + (SELECT count(*) FROM usable_train)) / (1 + doc_count)) + 1 AS idf
FROM (
    SELECT text_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term
    FROM usable_train
)
GROUP BY term QUALIFY term_rank <= 1000

-- uses: graph_scores
WITH timely AS (
    SELECT mail_id, response_id, status FROM unique_mails JOIN calls USING (mail_id)
    WHERE error_code IS NULL
        AND epoch_us(responded_at) - epoch_us(received_at) BETWEEN 0 AND 900000000
    QUALIFY row_number() OVER (PARTITION BY mail_id ORDER BY responded_at, response_id) = 1
)
SELECT mail_id, response_id, if(origin = 'reply', 'model', 'heuristic') AS graph_source, score, band
FROM unique_mails LEFT JOIN timely USING (mail_id)
JOIN graph_scores ON origin = if(status = 'valid', 'reply', 'mail')
    AND id = if(status = 'valid', response_id, mail_id)

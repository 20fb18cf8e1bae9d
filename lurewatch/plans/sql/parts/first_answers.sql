-- uses: calls
SELECT * FROM calls WHERE error_code IS NULL
QUALIFY row_number() OVER (PARTITION BY mail_id ORDER BY responded_at, response_id) = 1

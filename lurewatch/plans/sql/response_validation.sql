-- uses: calls
SELECT response_id, mail_id, fence, status FROM calls WHERE error_code IS NULL

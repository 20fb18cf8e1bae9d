SELECT mail_id, verdict_id, decided_at, label, subtype,
    count(*) OVER mail AS verdict_count,
    coalesce(bool_or(label = 0) OVER mail AND bool_or(label = 1) OVER mail, false) AS disputed
FROM verdicts
WINDOW mail AS (PARTITION BY mail_id)
QUALIFY label IN (0, 1)
    AND row_number() OVER (PARTITION BY mail_id ORDER BY decided_at DESC, verdict_id DESC) = 1

-- uses: scanned_mails
WITH counted AS (
    SELECT coalesce(model_name, '(unknown)') AS model_name, a.factor,
        count(*) FILTER (a.fired AND b.fired) AS both_count,
        count(*) FILTER (a.fired AND NOT b.fired) AS model_only,
        count(*) FILTER (NOT a.fired AND b.fired) AS heuristic_only,
        count(*) FILTER (NOT a.fired AND NOT b.fired) AS neither_count,
        avg((a.fired = b.fired)::INTEGER) AS agreement,
        avg(a.fired::INTEGER) AS p, avg(b.fired::INTEGER) AS q, p * q + (1 - p) * (1 - q) AS chance
    FROM scanned_mails m
    JOIN graph_factors a USING (origin, id)
    JOIN graph_factors b ON b.origin = 'mail' AND b.id = mail_id AND b.factor = a.factor
    WHERE graph_source = 'model' GROUP BY 1, 2
)
SELECT * EXCLUDE (p, q, chance), (agreement - chance) / nullif(1 - chance, 0) AS kappa FROM counted

-- uses: risk_factors, merge_verdicts
WITH steps AS (SELECT w::INTEGER AS w FROM generate_series(0, 100, 5) AS series(w)),
candidates AS (
    SELECT [a.w, b.w, c.w, d.w, 100 - a.w - b.w - c.w - d.w] AS w
    FROM steps a, steps b, steps c, steps d WHERE a.w + b.w + c.w + d.w <= 100
), patterns AS (
    SELECT [claimed_identity_mismatch, urgency_high, authority_spoof, payload_links,
            action_request]::INTEGER[] AS fired, label, count(*) AS n
    FROM risk_factors JOIN merge_verdicts USING (mail_id) GROUP BY ALL
), judged AS (
    SELECT w,
        abs(w[1] - 25) + abs(w[2] - 30) + abs(w[3] - 20) + abs(w[4] - 15) + abs(w[5] - 10)
            AS distance,
        coalesce(sum(n) FILTER (label = 1 AND list_dot_product(w, fired) > 50), 0)::BIGINT AS tp,
        coalesce(sum(n) FILTER (label = 0 AND list_dot_product(w, fired) > 50), 0)::BIGINT AS fp,
        coalesce(sum(n) FILTER (label = 1 AND list_dot_product(w, fired) <= 50), 0)::BIGINT AS fn,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM candidates LEFT JOIN patterns ON true GROUP BY w
)
SELECT (row_number() OVER (ORDER BY f1 DESC, distance, w))::INTEGER AS candidate_rank,
    w[1] AS claimed_identity_mismatch, w[2] AS urgency_high, w[3] AS authority_spoof,
    w[4] AS payload_links, w[5] AS action_request, distance, tp, fp, fn, f1
FROM judged QUALIFY candidate_rank <= 10

-- uses: factor_breakdown, sender_domain_mismatch, merge_verdicts
WITH parts AS (
    SELECT mail_id, factor_no, factor, weight, contribution, status FROM factor_breakdown
    UNION ALL
    SELECT mail_id, 6, 'reply_mismatch', 20, if(reply_mismatch, 20, 0),
        if(reply_mismatch, 'TRIGGERED', 'not triggered')
    FROM sender_domain_mismatch
), totals AS (
    SELECT mail_id, least(sum(contribution), 100)::INTEGER AS total,
        string_agg(format('{} {}/{} {}', factor, contribution, weight, status), ', '
                   ORDER BY factor_no) AS factors
    FROM parts GROUP BY mail_id
)
SELECT mail_id, graph_source, factors, s.score AS standard_score, total AS score,
    CASE WHEN total >= 70 THEN 'HIGH' WHEN total >= 40 THEN 'MEDIUM'
         WHEN total > 0 THEN 'LOW' ELSE 'MINIMAL' END AS band,
    CASE label WHEN 1 THEN if(total > 50, 'tp', 'fn') WHEN 0 THEN if(total > 50, 'fp', 'tn') END
        AS outcome
FROM totals JOIN scanned_mails s USING (mail_id) LEFT JOIN merge_verdicts USING (mail_id)

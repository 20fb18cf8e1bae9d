-- uses: graph_factors
SELECT origin, id,
    bool_or(fired AND factor_no = 1) AS claimed_identity_mismatch,
    bool_or(fired AND factor_no = 2) AS urgency_high,
    bool_or(fired AND factor_no = 3) AS authority_spoof,
    bool_or(fired AND factor_no = 4) AS payload_links,
    bool_or(fired AND factor_no = 5) AS action_request,
    least(sum(weight * fired::INTEGER), 100)::INTEGER AS score,
    CASE WHEN score >= 70 THEN 'HIGH' WHEN score >= 40 THEN 'MEDIUM'
         WHEN score > 0 THEN 'LOW' ELSE 'MINIMAL' END AS band
FROM graph_factors GROUP BY origin, id

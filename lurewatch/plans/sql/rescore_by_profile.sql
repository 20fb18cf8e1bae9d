-- uses: risk_score, usable_profiles
WITH rescored AS (
    SELECT profile, id AS mail_id, least(sum(p.weight * fired::BIGINT), 100)::BIGINT AS points
    FROM graph_factors JOIN usable_profiles p USING (factor)
    WHERE origin = 'mail' GROUP BY profile, id
)
SELECT profile, band AS standard_band,
    CASE WHEN points >= 70 THEN 'HIGH' WHEN points >= 40 THEN 'MEDIUM'
         WHEN points > 0 THEN 'LOW' ELSE 'MINIMAL' END AS profile_band,
    count(*) AS mail_count, sum(points)::BIGINT AS score_sum,
    min(points) AS min_score, max(points) AS max_score
FROM rescored JOIN risk_score USING (mail_id) GROUP BY ALL

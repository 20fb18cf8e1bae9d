-- uses: scanned_mails, merge_verdicts, usable_profiles
SELECT profile,
    count(*) FILTER (label = 1 AND flagged) AS tp,
    count(*) FILTER (label = 0 AND flagged) AS fp,
    count(*) FILTER (label = 1 AND NOT flagged) AS fn,
    count(*) FILTER (label = 0 AND NOT flagged) AS tn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (rank() OVER (ORDER BY f1 DESC))::INTEGER AS f1_rank
FROM (SELECT DISTINCT profile FROM usable_profiles)
LEFT JOIN (
    SELECT profile, label, sum(p.weight * fired::BIGINT) > 50 AS flagged
    FROM scanned_mails JOIN merge_verdicts USING (mail_id)
    JOIN graph_factors USING (origin, id) JOIN usable_profiles p USING (factor)
    GROUP BY profile, mail_id, label
) USING (profile)
GROUP BY profile

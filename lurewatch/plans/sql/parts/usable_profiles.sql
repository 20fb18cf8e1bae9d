-- uses: factor_rules
SELECT profile, factor, p.weight
FROM weight_profiles p JOIN factor_rules USING (factor)
QUALIFY count(p.weight) OVER (PARTITION BY profile) = 5

-- uses: graph_factors, searched, risk_score
WITH all_terms AS (
    SELECT * FROM dictionary
    UNION ALL
    SELECT 'link', unnest(terms), 0 FROM factor_rules WHERE factor_no = 4
), free AS (
    SELECT id, kind, term, term_no
    FROM (
        SELECT *, if(kind = 'link', lower(array_to_string(links, ' ')), search_text) AS text
        FROM searched, all_terms WHERE origin = 'mail'
    )
    WHERE CASE WHEN contains(text, term)
        THEN regexp_matches(text, '(^|[^\p{L}\p{N}_])' || term || '([^\p{L}\p{N}_]|$)') END
), by_words AS (
    SELECT id, [
        arg_min(term, term_no) FILTER (kind = 'identity')
            IN ('security team', 'support team', 'admin team', 'billing department'),
        bool_or(kind = 'urgency' AND term_no <= 17),
        bool_or(kind = 'authority' AND term_no <= 25),
        bool_or(kind = 'link'),
        bool_or(kind = 'action' AND term_no <= 17)] AS found
    FROM free GROUP BY id
)
SELECT mail_id, score, band, sum(weight * stands::INTEGER)::INTEGER AS word_score,
    CASE WHEN word_score >= 70 THEN 'HIGH' WHEN word_score >= 40 THEN 'MEDIUM'
         WHEN word_score > 0 THEN 'LOW' ELSE 'MINIMAL' END AS word_band,
    coalesce(string_agg(factor, ', ' ORDER BY factor_no) FILTER (stands != fired), '') AS changed
FROM risk_score
JOIN (
    SELECT *, coalesce(found[factor_no], false) AS stands
    FROM graph_factors LEFT JOIN by_words USING (id) WHERE origin = 'mail'
) ON id = mail_id
GROUP BY mail_id, score, band

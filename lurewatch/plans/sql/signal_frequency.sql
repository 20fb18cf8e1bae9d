-- uses: risk_score
SELECT kind, term, count(*) AS mail_count,
    count(*) / (SELECT count(*) FROM unique_mails) AS mail_share,
    count(*) FILTER (score >= 70) AS high_count,
    count(*) FILTER (NOT contains(
        regexp_replace('.' || search_text || '.', '([^\p{L}\p{N}_])', '<\1>', 'g'),
        '>' || replace(term, ' ', '< >') || '<')) AS embedded_count
FROM term_hits JOIN searched USING (origin, id) JOIN risk_score ON mail_id = id
WHERE origin = 'mail' AND kind IN ('urgency', 'authority') GROUP BY kind, term

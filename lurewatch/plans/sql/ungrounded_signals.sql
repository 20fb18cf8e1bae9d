-- uses: scanned_mails
WITH answered AS (
    SELECT * FROM scanned_mails JOIN graphs USING (origin, id) WHERE graph_source = 'model'
), claims AS (
    SELECT mail_id, search_text, 'claimed_identity' AS field, claimed_identity AS signal FROM answered
    UNION ALL
    SELECT mail_id, search_text, 'urgency_signals', unnest(urgency_signals) FROM answered
    UNION ALL
    SELECT mail_id, search_text, 'authority_signals', unnest(authority_signals) FROM answered
)
SELECT DISTINCT mail_id, field, signal,
    len([term FOR term IN terms IF contains(lower(signal), term)]) > 0 AS fires_factor
FROM claims JOIN factor_rules
    ON factor_no = list_position(['claimed_identity', 'urgency_signals', 'authority_signals'], field)
WHERE NOT contains(search_text, lower(signal))

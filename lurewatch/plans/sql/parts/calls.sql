WITH fenced AS (
    SELECT DISTINCT ON (response_id) *,
        CASE WHEN contains(response, '```json') THEN 'json'
             WHEN contains(response, '```') THEN 'plain' ELSE 'none' END AS fence,
        regexp_replace(
            CASE fence WHEN 'json' THEN regexp_extract(response, '(?s)```json(.*?)(```|$)', 1)
                       WHEN 'plain' THEN string_split(response, '```')[2] ELSE response END,
            '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS payload
    FROM model_responses
), entries AS (
    SELECT response_id, entry.key, arg_max(coalesce(entry.value, 'null'::JSON), entry.id) AS value
    FROM fenced, json_each(
        CASE WHEN json_valid(payload) AND payload ^@ '{' THEN payload ELSE '{}' END) AS entry
    WHERE entry.key IN ('claimed_identity', 'requested_action', 'urgency_signals',
                        'authority_signals', 'payload_targets')
    GROUP BY response_id, entry.key
), objects AS (
    SELECT response_id, count(*) AS key_count, json_group_object(key, value) AS graph,
        bool_and(CASE WHEN key IN ('claimed_identity', 'requested_action')
            THEN json_type(value) IN ('VARCHAR', 'NULL')
            ELSE json_type(value) = 'ARRAY'
                AND len([t FOR t IN json_type(value, '$[*]') IF t != 'VARCHAR']) = 0 END) AS typed
    FROM entries GROUP BY response_id
)
SELECT fenced.*, graph,
    CASE WHEN error_code IS NOT NULL THEN NULL
         WHEN coalesce(payload, '') = '' THEN 'empty'
         WHEN NOT json_valid(payload) OR regexp_matches(
             regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
             THEN 'not_json'
         WHEN NOT payload ^@ '{' THEN 'not_object'
         WHEN coalesce(key_count, 0) < 5 THEN 'missing_key'
         WHEN NOT typed THEN 'wrong_type' ELSE 'valid' END AS status
FROM fenced LEFT JOIN objects USING (response_id)

-- uses: term_hits
SELECT origin, id, action_term, coalesce(claim_count, 0)::INTEGER AS claim_count,
    (strpos(search_text, action_term) - 1)::INTEGER AS term_offset,
    array_to_string([upper(w[1]) || w[2:] FOR w IN string_split(identity_term, ' ')], ' ')
        AS claimed_identity,
    regexp_replace(
        search_text[greatest(term_offset - 20, 0) + 1 : term_offset + 50],
        '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS requested_action,
    coalesce(urgency, []) AS urgency_signals,
    coalesce(authority, []) AS authority_signals,
    links AS payload_targets
FROM searched
LEFT JOIN (
    SELECT origin, id,
        arg_min(term, term_no) FILTER (kind = 'identity') AS identity_term,
        count(*) FILTER (kind = 'identity') AS claim_count,
        arg_min(term, term_no) FILTER (kind = 'action') AS action_term,
        list(term ORDER BY term_no) FILTER (kind = 'urgency') AS urgency,
        list(term ORDER BY term_no) FILTER (kind = 'authority') AS authority
    FROM term_hits GROUP BY origin, id
) USING (origin, id)

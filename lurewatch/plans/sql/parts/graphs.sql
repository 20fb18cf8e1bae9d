-- uses: keyword_graphs, calls
SELECT origin, id, claimed_identity, requested_action, urgency_signals, authority_signals,
    payload_targets
FROM keyword_graphs
UNION ALL
SELECT 'reply', response_id, graph ->> 'claimed_identity', graph ->> 'requested_action',
    graph ->> '$.urgency_signals[*]', graph ->> '$.authority_signals[*]',
    graph ->> '$.payload_targets[*]'
FROM calls WHERE status = 'valid'

-- uses: keyword_graphs
SELECT id AS mail_id, claimed_identity, requested_action,
    coalesce(array_to_string(urgency_signals, ', '), '') AS urgency_signals,
    coalesce(array_to_string(authority_signals, ', '), '') AS authority_signals,
    coalesce(array_to_string(payload_targets, ', '), '') AS payload_targets
FROM keyword_graphs WHERE origin = 'mail'

-- uses: scanned_mails
SELECT mail_id, graph_source, response_id,
    CASE WHEN graph_source = 'model' THEN NULL
         WHEN response_id IS NOT NULL THEN 'invalid_answer'
         WHEN mail_id IN (SELECT mail_id FROM calls) THEN 'calls_failed'
         ELSE 'not_asked' END AS fallback_reason,
    claimed_identity, requested_action,
    coalesce(array_to_string(urgency_signals, ', '), '') AS urgency_signals,
    coalesce(array_to_string(authority_signals, ', '), '') AS authority_signals,
    coalesce(array_to_string(payload_targets, ', '), '') AS payload_targets
FROM scanned_mails JOIN graphs USING (origin, id)

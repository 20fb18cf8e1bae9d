-- uses: scanned_mails, mail_links
SELECT mail_id, sender,
    coalesce(nullif(subject, ''), '(no subject)') AS subject,
    coalesce(nullif(date_header, ''), '(unknown)') AS date_header,
    graph_source, score, band,
    coalesce((SELECT string_agg(factor, ', ' ORDER BY factor_no) FROM graph_factors f
              WHERE f.origin = m.origin AND f.id = m.id AND fired), '(none)') AS triggered,
    coalesce((SELECT string_agg(url, ', ' ORDER BY link_no) FROM mail_links l
              WHERE l.mail_id = m.mail_id), '(none)') AS links,
    coalesce(nullif(claimed_identity, ''), '(none detected)') AS claimed_identity,
    coalesce(nullif(requested_action, ''), '(none detected)') AS requested_action,
    if(urgency_signals = [], '(none)', array_to_string(urgency_signals, ', ')) AS urgency_signals,
    if(authority_signals = [], '(none)', array_to_string(authority_signals, ', '))
        AS authority_signals,
    if(payload_targets = [], '(none)', array_to_string(payload_targets, ', ')) AS payload_targets
FROM scanned_mails m JOIN graphs USING (origin, id)

-- uses: dictionary
-- The five factors with their standard weights and the terms that fire them.
SELECT *
FROM (VALUES
    (1, 'claimed_identity_mismatch', 25,
        ['security', 'support', 'admin', 'billing', 'verify', 'account']),
    (2, 'urgency_high', 30,
        ['urgent', 'immediate', 'now', 'asap', 'emergency', 'critical', '24h', 'hours', 'deadline',
         'expire', 'suspend', 'closure', 'terminate', 'hurry', 'limited time']),
    (3, 'authority_spoof', 20,
        (SELECT list(term) FROM dictionary WHERE kind = 'authority' AND term_no <= 25)),
    (4, 'payload_links', 15,
        ['verify', 'login', 'signin', 'account', 'secure', 'update', 'confirm', 'validate',
         'authenticate', 'reset', 'recover', 'unlock', 'restore', 'activate']),
    (5, 'action_request', 10,
        (SELECT list(term) FROM dictionary WHERE kind = 'action' AND term_no <= 17))
) AS rules(factor_no, factor, weight, terms)

-- The urgency, authority, identity and action terms, each list in its order of priority.
SELECT kind, unnest(terms) AS term, generate_subscripts(terms, 1)::INTEGER AS term_no
FROM (VALUES
    ('urgency', ['urgent', 'immediate', 'asap', 'emergency', 'critical', '24 hours', '24h',
        'hours left', 'deadline', 'expire', 'suspend', 'closure', 'terminate', 'act now', 'hurry',
        'limited time', 'expires today', 'final notice', 'last chance']),
    ('authority', ['security team', 'it department', 'help desk', 'support team', 'admin',
        'administrator', 'bank', 'irs', 'government', 'microsoft', 'apple', 'google', 'amazon',
        'paypal', 'linkedin', 'facebook', 'instagram', 'twitter', 'github', 'gitlab', 'security',
        'compliance', 'legal', 'hr', 'human resources', 'verification', 'account team', 'billing',
        'fraud prevention']),
    ('identity', ['security team', 'support team', 'admin team', 'it team', 'help desk',
        'customer service', 'verification team', 'fraud team', 'compliance team',
        'billing department']),
    ('action', ['click', 'verify', 'confirm', 'update', 'provide', 'enter', 'submit', 'login',
        'sign in', 'download', 'open', 'visit', 'go to', 'follow', 'access', 'reset', 'change',
        'validate', 'authenticate', 'unlock', 'restore', 'activate'])
) AS lists(kind, terms)

-- uses: term_hits, merge_verdicts
SELECT kind, term,
    count(*) FILTER (label = 1) AS phishing_hits, count(*) FILTER (label = 0) AS legitimate_hits,
    coalesce(phishing_hits / nullif(count(label), 0), 0) AS "precision",
    coalesce(phishing_hits / nullif((
        SELECT count(*) FROM merge_verdicts JOIN unique_mails USING (mail_id) WHERE label = 1
    ), 0), 0) AS recall
FROM dictionary
LEFT JOIN (term_hits JOIN merge_verdicts ON origin = 'mail' AND id = mail_id) USING (kind, term)
GROUP BY kind, term

-- uses: scored_mails
SELECT sender_domain, factor, count(*) AS mail_count, count(*) FILTER (fired) AS triggered_count,
    count(*) FILTER (fired AND score >= 70 AND score - weight < 70) AS decisive_count
FROM scored_mails JOIN graph_factors ON origin = 'mail' AND id = mail_id
WHERE sender_domain IS NOT NULL
GROUP BY sender_domain, factor

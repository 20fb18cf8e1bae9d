-- uses: scored_mails, mail_hosts, merge_verdicts
WITH confirmed AS (
    SELECT host, min(decided_at) FILTER (label = 1) AS since
    FROM mail_hosts JOIN merge_verdicts USING (mail_id) GROUP BY host HAVING avg(label) > 0.5
)
SELECT mail_id, mailbox_id, first(host ORDER BY since, host) AS host, min(since) AS confirmed_at,
    count(*)::INTEGER AS host_count, received_at > confirmed_at AS arrived_after, score
FROM scored_mails JOIN mail_hosts USING (mail_id) JOIN confirmed USING (host)
ANTI JOIN merge_verdicts USING (mail_id)
GROUP BY mail_id, mailbox_id, received_at, score

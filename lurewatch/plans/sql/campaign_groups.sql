-- uses: scored_mails, mail_hosts
WITH RECURSIVE risky AS (SELECT * FROM scored_mails WHERE score >= 70),
traits AS (
    SELECT mail_id, unnest([sender_address, reply_address]) AS trait FROM risky
    UNION SELECT mail_id, host FROM risky JOIN mail_hosts USING (mail_id)
), ties AS (
    SELECT mail_id AS a, min(mail_id) OVER (PARTITION BY trait) AS b
    FROM traits WHERE trait IS NOT NULL
), arcs AS (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
reached(mail_id, source_id) AS (
    SELECT mail_id, mail_id FROM risky WHERE mail_id NOT IN (SELECT a FROM ties WHERE b < a)
    UNION SELECT b, source_id FROM reached JOIN arcs ON a = mail_id WHERE b > source_id
), members AS (
    SELECT mail_id, mailbox_id, min(source_id) AS campaign_id
    FROM reached JOIN risky USING (mail_id) GROUP BY ALL
)
SELECT mail_id, campaign_id, count(*) OVER campaign AS campaign_size,
    count(DISTINCT mailbox_id) OVER campaign AS mailbox_count
FROM members WINDOW campaign AS (PARTITION BY campaign_id)

-- uses: scored_mails, mail_hosts
WITH RECURSIVE pairs AS (
    SELECT mail_id, sender_address, host, score FROM scored_mails JOIN mail_hosts USING (mail_id)
    WHERE sender_address IS NOT NULL
), nodes AS (
    SELECT kind, node, count(*) AS mail_count, avg(score) AS own_risk
    FROM (SELECT 'sender' AS kind, sender_address AS node, mail_id, score FROM pairs
          UNION SELECT 'host', host, mail_id, score FROM pairs)
    GROUP BY kind, node
), arcs AS (
    SELECT sender_address AS node, host AS neighbour FROM pairs
    UNION ALL SELECT host, sender_address FROM pairs
), spreading(step, node, reputation) AS (
    SELECT 0, node, own_risk FROM nodes
    UNION ALL
    SELECT step + 1, arcs.node, own_risk / 2 + avg(reputation) / 2
    FROM spreading JOIN arcs ON neighbour = spreading.node JOIN nodes ON nodes.node = arcs.node
    WHERE step < 10 GROUP BY step, arcs.node, own_risk
)
SELECT nodes.*, reputation FROM nodes JOIN spreading USING (node) WHERE step = 10

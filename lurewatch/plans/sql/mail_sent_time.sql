-- uses: unique_mails
WITH parsed AS (
    SELECT *, regexp_extract(lower(date_header),
        '^ *(?:(?:mon|tue|wed|thu|fri|sat|sun), +)?(\d\d?) +([a-z]{3}) +(\d{4}) +'
        || '(\d\d:\d\d)(:[0-5]\d)? +(?:([+-])(\d\d)([0-5]\d)|gmt|utc|ut)(?: +\(.*\))? *$',
        ['d', 'm', 'y', 'hm', 's', 'sign', 'zh', 'zm']) AS f
    FROM unique_mails
), timed AS (
    SELECT *,
        try_strptime(concat_ws(' ', f.d, f.m, f.y, f.hm || coalesce(nullif(f.s, ''), ':00')),
            '%d %b %Y %H:%M:%S') AS clock,
        coalesce(try_cast(f.zh AS INTEGER) * 60 + try_cast(f.zm AS INTEGER), 0) AS zone_minutes,
        CASE WHEN year(clock) >= 1900 AND zone_minutes <= 18 * 60 THEN timezone('UTC',
            clock - to_minutes(if(f.sign = '-', -zone_minutes, zone_minutes))) END AS sent_at
    FROM parsed
)
SELECT mail_id,
    CASE WHEN coalesce(trim(date_header, ' '), '') = '' THEN 'missing'
         WHEN sent_at IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
    sent_at, (floor(epoch(received_at)) - epoch(sent_at))::BIGINT AS delay_seconds
FROM timed

-- uses: searched
SELECT *,
    nullif(lower(rtrim(split_part(regexp_replace(
        regexp_extract(url, '://([^/?#]*)', 1), '^.*@', ''), ':', 1), '.,;!)''')), '') AS host
FROM (
    SELECT id AS mail_id, generate_subscripts(links, 1)::INTEGER AS link_no, unnest(links) AS url
    FROM searched WHERE origin = 'mail'
)

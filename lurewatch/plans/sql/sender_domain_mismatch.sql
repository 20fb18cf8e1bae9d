-- uses: unique_mails
WITH addresses AS (
    SELECT mail_id, [
        CASE WHEN regexp_full_match(bare, '[^@]+@[^@]+')
            AND NOT regexp_matches(bare, '[<>\t-\r\x1c-\x1f\x85\p{Z}]') THEN bare END
        FOR bare IN [
            lower(trim(coalesce(regexp_extract_all(header, '<([^<>]*)>', 1)[-1], header), ' '))
            FOR header IN [sender, reply_to, return_path]]] AS found
    FROM unique_mails
)
SELECT mail_id,
    found[1] AS sender_address, string_split(found[1], '@')[2] AS sender_domain,
    found[2] AS reply_address, string_split(found[2], '@')[2] AS reply_domain,
    string_split(found[3], '@')[2] AS return_domain,
    coalesce(sender_domain != reply_domain, false) AS reply_mismatch,
    coalesce(sender_domain != return_domain, false) AS return_mismatch
FROM addresses

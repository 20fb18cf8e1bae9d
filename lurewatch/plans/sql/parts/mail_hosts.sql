-- uses: mail_links
SELECT DISTINCT mail_id, host FROM mail_links WHERE host IS NOT NULL

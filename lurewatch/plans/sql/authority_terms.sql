-- uses: term_hits
SELECT id AS mail_id, term, term_no FROM term_hits WHERE origin = 'mail' AND kind = 'authority'

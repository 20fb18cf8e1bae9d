-- uses: keyword_graphs
SELECT id AS mail_id, claimed_identity, claim_count FROM keyword_graphs WHERE origin = 'mail'

-- uses: keyword_graphs
SELECT id AS mail_id, action_term, term_offset, requested_action
FROM keyword_graphs WHERE origin = 'mail'

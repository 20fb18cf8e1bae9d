-- uses: graphs, factor_rules
SELECT origin, id, factor_no, factor, weight,
    len([item FOR item IN
        [[claimed_identity], urgency_signals, authority_signals, payload_targets,
         [requested_action]][factor_no]
        IF len([term FOR term IN terms IF contains(lower(item), term)]) > 0]) > 0 AS fired
FROM graphs, factor_rules

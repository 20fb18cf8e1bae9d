-- uses: risk_score, mail_links
WITH field_values AS (
    SELECT mail_id, unnest(['subject', 'body_text', 'sender', 'reply_to']) AS field_name,
        unnest([subject, body_text, sender, reply_to]) AS value
    FROM unique_mails
    UNION ALL SELECT mail_id, 'link', url FROM mail_links
    UNION ALL SELECT mail_id, 'filename', unnest(attachments).filename FROM unique_mails
), hits AS (
    SELECT DISTINCT mail_id, factor, weight
    FROM field_values
    JOIN (SELECT *, unnest(terms) AS term FROM custom_factors) USING (field_name)
    WHERE weight IS NOT NULL AND term != '' AND contains(lower(value), lower(term))
), totals AS (
    SELECT mail_id, r.score AS base_score,
        coalesce(string_agg(factor, ', ' ORDER BY factor), '') AS fired,
        least(r.score + coalesce(sum(weight), 0), 100)::BIGINT AS score
    FROM risk_score r LEFT JOIN hits USING (mail_id) GROUP BY mail_id, r.score
)
SELECT *, CASE WHEN score >= 70 THEN 'HIGH' WHEN score >= 40 THEN 'MEDIUM'
               WHEN score > 0 THEN 'LOW' ELSE 'MINIMAL' END AS band
FROM totals

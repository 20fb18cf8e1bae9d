-- uses: risk_score, sender_domain_mismatch
SELECT *
FROM unique_mails JOIN risk_score USING (mail_id) JOIN sender_domain_mismatch USING (mail_id)

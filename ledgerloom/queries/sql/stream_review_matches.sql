SELECT review_id, txn_id, entity_id, account_code, debit, credit, is_error,
       ((epoch_us(reviewed_at) - epoch_us(posted_at)) // 3600000000)::INT AS lag_hours
FROM audit_reviews JOIN journal_lines USING (txn_id)
WHERE reviewed_at BETWEEN posted_at AND posted_at + INTERVAL 720 HOUR

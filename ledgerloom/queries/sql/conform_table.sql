SELECT txn_id, entity_id, typed.txn_date, month, typed.year, account_code, account_name, txn_type,
       typed.debit, typed.credit, description, voucher_type, sent_at AS posted_at, feed_id
FROM journal_feed JOIN $standardize_fields AS typed USING (feed_id)

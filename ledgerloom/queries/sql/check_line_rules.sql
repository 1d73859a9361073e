WITH line AS $filled_lines
SELECT txn_id, 'month' AS rule_name, entity_id FROM line ANTI JOIN $calendar_months USING (month)
UNION ALL SELECT txn_id, 'txn_type', entity_id FROM line WHERE txn_type NOT IN ('Debit', 'Credit')
UNION ALL SELECT txn_id, 'voucher_type', entity_id FROM line
    WHERE voucher_type NOT IN ('Sales', 'Purchase', 'Payment', 'Receipt', 'Journal')
UNION ALL SELECT txn_id, 'wrong_side', entity_id FROM line
    WHERE CASE txn_type WHEN 'Debit' THEN credit WHEN 'Credit' THEN debit END <> 0
UNION ALL SELECT txn_id, 'negative', entity_id FROM line WHERE least(debit, credit) < 0
UNION ALL SELECT txn_id, 'no_amount', entity_id FROM line WHERE debit = 0 AND credit = 0

SELECT statement_id, period_pos, debit_amount, credit_amount, closing_balance
FROM $period_texts

SELECT statement_id, period_pos, label, month
FROM $period_texts

SELECT statement_id, period_pos, entity_id, month,
       coalesce(try_cast(regexp_extract(
           COLUMNS('debit_amount|credit_amount|closing_balance'), $number_pattern, 1)
           AS DECIMAL(18, 2)), 0) AS '\0'
FROM $period_texts

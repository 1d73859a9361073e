SELECT entity_id, year, month,
       row_number() OVER (PARTITION BY entity_id, base_date ORDER BY day_offset, measure_name)::INT
           AS line_no,
       base_date + day_offset AS txn_date, account_code, txn_type,
       if(txn_type = 'Debit', amount, 0) AS debit, amount - debit AS credit,
       description, voucher_type
FROM (
    UNPIVOT $derive_accruals
    ON COLUMNS(* EXCLUDE (entity_id, base_date, submission_id, year, month))
    INTO NAME measure_name VALUE amount
) JOIN posting_rules USING (measure_name)

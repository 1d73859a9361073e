SELECT s.entity_id, s.account_code, s.year, s.month, statement_id,
       total_debit AS statement_debit, total_credit AS statement_credit,
       coalesce(sum(debit) FILTER (s.account_code IN ('ALL', l.account_code)), 0) AS ledger_debit,
       coalesce(sum(credit) FILTER (s.account_code IN ('ALL', l.account_code)), 0) AS ledger_credit,
       greatest(abs(total_debit - ledger_debit), abs(total_credit - ledger_credit)) <= 0.01
           AS matched
FROM $newest_periods AS s LEFT JOIN journal_lines AS l USING (entity_id, year, month)
GROUP BY 1, 2, 3, 4, 5, 6, 7

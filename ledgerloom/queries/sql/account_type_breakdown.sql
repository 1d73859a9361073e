SELECT entity_id, year, account_type, category, count(*) AS accounts,
       sum(debits) AS total_debit, sum(credits) AS total_credit,
       total_credit - total_debit AS net_amount
FROM (
    SELECT entity_id, year, account_code, sum(debit) AS debits, sum(credit) AS credits
    FROM journal_lines
    GROUP BY ALL
) JOIN accounts USING (account_code)
GROUP BY entity_id, year, account_type, category

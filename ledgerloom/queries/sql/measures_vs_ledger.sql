SELECT entity_id, year, month, measure_name, submitted,
       coalesce(sum(if(rule.txn_type = 'Debit', debit - credit, credit - debit)), 0) AS booked,
       booked - submitted AS variance,
       round(((variance * 10000000)::HUGEINT // nullif(abs(submitted) * 100, 0)::HUGEINT) * 0.001,
             2) AS variance_pct
FROM (
    UNPIVOT $derive_accruals
    ON sales, services, cogs, salaries, rent, marketing, depreciation, interest, misc
    INTO NAME measure_name VALUE submitted
)
JOIN posting_rules AS rule USING (measure_name)
LEFT JOIN $filled_lines USING (entity_id, year, month, account_code)
GROUP BY 1, 2, 3, 4, 5

SELECT y.entity_id, y.year,
       sum(if(account_type = 'Asset', debit - credit, 0)) AS total_assets,
       sum(if(account_type = 'Liability', credit - debit, 0)) AS total_liabilities,
       sum(if(account_type = 'Equity', credit - debit, 0)) AS total_equity,
       round(((total_liabilities * 100000)::HUGEINT
              // nullif(total_assets * 100, 0)::HUGEINT) * 0.001, 2) AS debt_to_asset_ratio,
       (SELECT closing_balance FROM monthly_summary AS s
        WHERE s.entity_id = y.entity_id AND s.year = y.year ORDER BY summary_id DESC LIMIT 1)
           AS last_closing_balance
FROM (
    SELECT entity_id, year FROM journal_lines UNION SELECT entity_id, year FROM monthly_summary
) AS y
LEFT JOIN $filled_lines AS l ON l.entity_id = y.entity_id AND l.year <= y.year
LEFT JOIN accounts USING (account_code)
GROUP BY y.entity_id, y.year

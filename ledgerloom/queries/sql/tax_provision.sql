SELECT entity_id, year, month,
       sum(if(account_name IN ('Sales Revenue', 'Service Revenue'), credit, 0)) AS total_revenue,
       sum(if(account_name = 'Tax Payable', credit, 0)) AS tax_provision,
       round(((tax_provision * 10000000)::HUGEINT
              // nullif(total_revenue * 100, 0)::HUGEINT) * 0.001, 2) AS effective_tax_rate_pct,
       total_revenue - tax_provision AS net_after_tax
FROM journal_lines
GROUP BY entity_id, year, month

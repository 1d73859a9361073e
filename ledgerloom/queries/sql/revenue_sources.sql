SELECT entity_id, year, account_name, cents * 0.01 AS total_revenue,
       round((cents * 100000 // sum(cents) OVER (PARTITION BY entity_id, year)) * 0.001, 2)
           AS revenue_share_pct,
       round((cents * 10 // len(months)) * 0.001, 2) AS avg_monthly_revenue,
       format('{} → {}', months[1], months[-1]) AS active_period
FROM (
    SELECT entity_id, year, line.account_name,
           (sum(credit) * 100)::HUGEINT AS cents, list(month ORDER BY month) AS months
    FROM journal_lines AS line JOIN accounts USING (account_code)
    WHERE credit > 0 AND account_type = 'Income'
    GROUP BY ALL
)

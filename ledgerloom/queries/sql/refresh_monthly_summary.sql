WITH builds AS (
    SELECT entity_id, year, month, is_final, sum(debit) AS total_debit, sum(credit) AS total_credit,
           500000 + sum(total_credit - total_debit) OVER (
               PARTITION BY entity_id, is_final ORDER BY year, month_no) AS closing_balance
    FROM (SELECT *, unnest([true, false]) AS is_final FROM $filled_lines)
    JOIN $calendar_months USING (month)
    WHERE is_final OR posted_at < TIMESTAMP '2024-07-01'
    GROUP BY entity_id, year, month, month_no, is_final
)
SELECT now.* EXCLUDE (is_final),
       CASE WHEN was.total_debit IS NULL THEN 'new'
            WHEN was.total_debit <> now.total_debit OR was.total_credit <> now.total_credit
                THEN 'restated'
            WHEN was.closing_balance <> now.closing_balance THEN 'rebalanced'
            ELSE 'unchanged' END AS change_kind
FROM (FROM builds WHERE is_final) AS now
LEFT JOIN (FROM builds WHERE NOT is_final) AS was USING (entity_id, year, month)

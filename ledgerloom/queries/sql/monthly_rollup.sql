SELECT entity_id, year, month, count(*) AS line_count, sum(debit) AS total_debit,
       sum(credit) AS total_credit, sum(credit - debit) AS net_profit_loss
FROM $filled_lines
GROUP BY ALL

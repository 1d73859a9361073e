SELECT entity_id, year, month, count(*) AS line_count, sum(debit) AS total_debit,
       sum(credit) AS total_credit, total_credit - total_debit AS net_profit_loss,
       if(net_profit_loss < 0, 'Loss', 'Profitable') AS month_status,
       max(posted_at) AS last_posted_at
FROM $filled_lines
GROUP BY entity_id, year, month

SELECT owner_id AS entity_id, year, count(DISTINCT o.entity_id) AS active_members,
       sum(revenue) AS group_revenue, sum(expenses) AS group_expenses,
       sum(net_profit) AS group_profit, sum(if(o.entity_id = owner_id, net_profit, 0)) AS own_profit
FROM $owners AS o JOIN $income_statement USING (entity_id)
GROUP BY owner_id, year

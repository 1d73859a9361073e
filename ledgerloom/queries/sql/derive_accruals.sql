SELECT *, round((sales + services) * 0.15, 2) AS tax, round(sales * 0.30, 2) AS receivables,
       round(cogs * 0.40, 2) AS payables
FROM (
    SELECT entity_id, base_date, submission_id,
           coalesce(COLUMNS(['sales', 'services', 'cogs', 'salaries', 'rent', 'marketing',
                             'depreciation', 'interest', 'misc']), 0),
           year, month
    FROM $latest_submissions
)

-- Journal lines with null amounts as 0.
SELECT * REPLACE (coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit)
FROM journal_lines

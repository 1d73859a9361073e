SELECT * FROM $with_statement_totals

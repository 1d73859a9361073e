SELECT * FROM journal_lines

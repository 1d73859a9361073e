SELECT account_code, line.* EXCLUDE (account_code), account_name
FROM $expand_postings AS line JOIN accounts USING (account_code)

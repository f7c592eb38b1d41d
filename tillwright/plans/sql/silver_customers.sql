SELECT * EXCLUDE (sheet_row, reason) FROM judged_customers WHERE reason IS NULL

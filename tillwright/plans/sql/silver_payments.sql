SELECT * EXCLUDE (sheet_row, reason) FROM judged_payments WHERE reason IS NULL

SELECT * EXCLUDE (sheet_row, reason) FROM judged_orders WHERE reason IS NULL

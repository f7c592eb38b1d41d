SELECT * EXCLUDE (sheet_row, reason) FROM judged_products WHERE reason IS NULL

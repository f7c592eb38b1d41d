SELECT * EXCLUDE (sheet_row, reason) FROM judged_delivery WHERE reason IS NULL

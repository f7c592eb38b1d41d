SELECT * FROM orders_upsert

SELECT * FROM gold_product_agg

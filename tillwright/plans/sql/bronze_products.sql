SELECT sheet_row, b['product_id'] AS product_id, b['name'] AS name, b['category'] AS category,
       b['price']::DECIMAL(18, 2) AS price, b['stock']::INT AS stock,
       b['rating']::DECIMAL(2, 1) AS rating,
       b['discount_percent']::DECIMAL(5, 2) AS discount_percent,
       b['return_rate']::DECIMAL(5, 2) AS return_rate, b['brand'] AS brand
FROM bronze_rows WHERE table_name = 'products'

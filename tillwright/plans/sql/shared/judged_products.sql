SELECT p.* REPLACE (row_key AS product_id, v['name'] AS name, v['category'] AS category,
                    v['brand'] AS brand),
       CASE WHEN row_key IS NULL THEN 'NULL product_id'
            WHEN price <= 0 THEN 'Invalid price' WHEN price IS NULL THEN 'NULL price'
            WHEN stock < 0 THEN 'Invalid stock' WHEN stock IS NULL THEN 'NULL stock' END AS reason
FROM bronze_products p JOIN bronze_rows USING (sheet_row) WHERE table_name = 'products'

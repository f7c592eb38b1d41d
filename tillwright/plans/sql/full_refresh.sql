SELECT unnest(layers) AS layer, table_name, row_count, money::DECIMAL(28, 2) AS money_total
FROM (
    SELECT ['bronze'], 'customers', count(*), NULL FROM bronze_customers
    UNION ALL SELECT ['bronze'], 'products', count(*), coalesce(sum(price), 0) FROM bronze_products
    UNION ALL SELECT ['bronze'], 'orders', count(*), coalesce(sum(total_amount), 0)
              FROM bronze_orders
    UNION ALL SELECT ['bronze'], 'payments', count(*), NULL FROM bronze_payments
    UNION ALL SELECT ['bronze'], 'delivery', count(*), NULL FROM bronze_delivery
    UNION ALL SELECT ['silver'], 'customers', count(*), NULL FROM silver_customers
    UNION ALL SELECT ['silver'], 'products', count(*), coalesce(sum(price), 0) FROM silver_products
    UNION ALL SELECT ['silver'], 'orders', count(*), coalesce(sum(total_amount), 0)
              FROM silver_orders
    UNION ALL SELECT ['silver'], 'payments', count(*), NULL FROM silver_payments
    UNION ALL SELECT ['silver'], 'delivery', count(*), NULL FROM silver_delivery
    UNION ALL SELECT ['audit'], 'rejected_rows', count(*), NULL FROM audit_entries
    UNION ALL SELECT ['gold', 'csv'], 'customer_agg', count(*), NULL FROM silver_customers
    UNION ALL SELECT ['gold', 'csv'], 'product_agg', count(*), coalesce(sum(total_revenue), 0)
              FROM gold_product_agg
) AS outputs(layers, table_name, row_count, money)

SELECT 'customer_agg' AS table_name,
       unnest(['age', 'customer_satisfaction_score', 'loyalty_points', 'total_orders',
               'avg_order_amount', 'total_payments', 'total_deliveries']) AS column_name
UNION ALL
SELECT 'product_agg', unnest(['price', 'stock', 'rating', 'discount_percent', 'return_rate',
                              'total_sold', 'total_revenue'])

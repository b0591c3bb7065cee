SELECT 'dim_customer' AS relation, count(*) AS rows FROM dim_customer
UNION ALL
SELECT 'dim_product' AS relation, count(*) AS rows FROM dim_product
UNION ALL
SELECT 'fact_sales' AS relation, count(*) AS rows FROM fact_sales

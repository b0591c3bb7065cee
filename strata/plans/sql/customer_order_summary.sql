SELECT f.customer_key, c.crm_key_1, count(DISTINCT f.order_number) AS orders, count(*) AS lines,
       CAST(coalesce(sum(f.revenue), 0) AS BIGINT) AS revenue,
       min(f.order_date) AS first_order, max(f.order_date) AS last_order
FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.surrogate_key
GROUP BY f.customer_key, c.crm_key_1

SELECT date_trunc('month', f.order_date)::DATE AS order_month, p.category_name,
       CAST(coalesce(sum(f.revenue), 0) AS BIGINT) AS revenue,
       CAST(coalesce(sum(f.quantity_sold), 0) AS BIGINT) AS units,
       count(*) AS lines, count(DISTINCT f.order_number) AS orders
FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.surrogate_key
GROUP BY 1, 2

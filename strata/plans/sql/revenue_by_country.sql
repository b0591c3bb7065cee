SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, c.country,
       CAST(coalesce(sum(f.revenue), 0) AS BIGINT) AS revenue,
       count(DISTINCT c.crm_key_1) AS customers, count(*) AS lines
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_key = c.surrogate_key
GROUP BY 1, 2

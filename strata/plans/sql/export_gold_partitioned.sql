SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month, count(*) AS rows
FROM fact_sales GROUP BY 1, 2

SELECT category_name, product_key, crm_key_3, name, revenue, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT p.category_name, r.product_key, p.crm_key_3, p.name, r.revenue,
         row_number() OVER (PARTITION BY p.category_name ORDER BY r.revenue DESC, r.product_key ASC) AS rnk
  FROM (SELECT product_key, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
        FROM fact_sales WHERE product_key IS NOT NULL GROUP BY product_key) r
  JOIN dim_product p ON r.product_key = p.surrogate_key)
WHERE rnk <= 10

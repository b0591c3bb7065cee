SELECT s.silver_lines, f.fact_lines, s.silver_revenue, f.fact_revenue,
       f.fact_lines - s.silver_lines AS extra_lines, f.fact_revenue - s.silver_revenue AS extra_revenue
FROM (SELECT count(*) AS silver_lines, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS silver_revenue FROM silver_sales) s,
     (SELECT count(*) AS fact_lines, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS fact_revenue FROM fact_sales) f

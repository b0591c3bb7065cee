bought AS (
  SELECT sls_cust_id, sls_order_dt, sls_sales FROM silver_sales
  WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
),
cohort AS (
  SELECT sls_cust_id, CAST(date_trunc('month', min(sls_order_dt)) AS DATE) AS cohort_month FROM bought GROUP BY 1
),
cohort_sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, sls_order_dt) AS INTEGER) AS months_since,
       count(DISTINCT sls_cust_id) AS customers, any_value(cohort_size) AS cohort_size,
       count(DISTINCT sls_cust_id) / any_value(cohort_size) AS retention,
       CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue
FROM bought JOIN cohort USING (sls_cust_id) JOIN cohort_sizes USING (cohort_month)
GROUP BY 1, 2

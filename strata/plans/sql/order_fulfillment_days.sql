SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS lines,
       avg(sls_ship_dt - sls_order_dt)::DOUBLE AS avg_ship_days,
       avg(CASE WHEN sls_ship_dt > sls_due_dt THEN 1.0 ELSE 0.0 END)::DOUBLE AS late_share
FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL
GROUP BY 1

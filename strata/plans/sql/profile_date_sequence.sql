SELECT sls_order_dt, sls_ship_dt, sls_due_dt FROM (
  SELECT *,
    CASE WHEN regexp_full_match(sls_order_dt, '[0-9]{8}') THEN CAST(try_strptime(sls_order_dt, '%Y%m%d') AS DATE) END AS o,
    CASE WHEN regexp_full_match(sls_ship_dt, '[0-9]{8}') THEN CAST(try_strptime(sls_ship_dt, '%Y%m%d') AS DATE) END AS sh,
    CASE WHEN regexp_full_match(sls_due_dt, '[0-9]{8}') THEN CAST(try_strptime(sls_due_dt, '%Y%m%d') AS DATE) END AS du
  FROM crm_sales_details
  WHERE length(sls_order_dt) = 8 AND length(sls_ship_dt) = 8 AND length(sls_due_dt) = 8)
WHERE coalesce(o > sh, false) OR coalesce(sh > du, false)

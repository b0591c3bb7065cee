SELECT prd_id, prd_key, prd_clean_key, prd_start_dt, prd_end_dt, versions
FROM (
  SELECT *, count(*) OVER (PARTITION BY prd_key) AS versions,
            max(coalesce(prd_end_dt, DATE '9999-12-31')) OVER (PARTITION BY prd_key) AS latest
  FROM silver_products)
WHERE coalesce(prd_end_dt, DATE '9999-12-31') = latest

-- Silver and gold relations as DuckDB common table expressions.
silver_customers AS (
  SELECT CAST(cst_id AS INTEGER) AS cst_id,
         cst_key,
         trim(cst_firstname, ' ') AS cst_firstname,
         trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
              ELSE cst_marital_status END AS cst_marital_status,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
              ELSE cst_gndr END AS cst_gndr,
         d AS cst_create_date
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY cst_id
             ORDER BY d DESC NULLS FIRST, cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST,
                      cst_lastname ASC NULLS LAST, cst_marital_status ASC NULLS LAST,
                      cst_gndr ASC NULLS LAST, cst_create_date ASC NULLS LAST) AS rn
    FROM (
      SELECT *, CASE WHEN regexp_full_match(trim(cst_create_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     THEN CAST(try_strptime(trim(cst_create_date, ' '), '%Y-%m-%d') AS DATE) END AS d
      FROM crm_cust_info
      WHERE cst_id IS NOT NULL))
  WHERE rn = 1
),
product_base AS (
  SELECT CAST(prd_id AS INTEGER) AS prd_id,
         prd_key,
         substr(trim(prd_key, ' '), 7) AS prd_clean_key,
         regexp_replace(substr(trim(prd_key, ' '), 1, 5), '^([^-]*)-', '\1_') AS prd_cat,
         trim(prd_nm, ' ') AS prd_nm,
         CASE WHEN regexp_full_match(trim(prd_cost, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(prd_cost, ' ') AS INTEGER) END AS prd_cost,
         CASE trim(prd_line, ' ') WHEN 'R' THEN 'Road' WHEN 'M' THEN 'Mountain'
              WHEN 'S' THEN 'Other sales' WHEN 'T' THEN 'Touring'
              ELSE trim(prd_line, ' ') END AS prd_line,
         CASE WHEN regexp_full_match(trim(prd_start_dt, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(trim(prd_start_dt, ' '), '%Y-%m-%d') AS DATE) END AS s,
         CASE WHEN regexp_full_match(trim(prd_end_dt, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(trim(prd_end_dt, ' '), '%Y-%m-%d') AS DATE) END AS e
  FROM crm_prd_info
),
silver_products AS (
  SELECT prd_id, prd_key, prd_clean_key, prd_cat, prd_nm, prd_cost, prd_line,
         CASE WHEN nxt IS NULL AND n = 1 AND e < s THEN e ELSE s END AS prd_start_dt,
         CASE WHEN nxt IS NOT NULL THEN CAST(nxt - 1 AS DATE)
              WHEN n = 1 AND e < s THEN s
              WHEN e < s THEN NULL
              ELSE e END AS prd_end_dt
  FROM (
    SELECT *, lead(s) OVER (PARTITION BY prd_key ORDER BY s ASC NULLS LAST, prd_id) AS nxt,
              count(*) OVER (PARTITION BY prd_key) AS n
    FROM product_base)
),
sales_abs AS (
  SELECT trim(sls_ord_num, ' ') AS sls_ord_num,
         trim(sls_prd_key, ' ') AS sls_prd_key,
         CAST(sls_cust_id AS INTEGER) AS sls_cust_id,
         CASE WHEN regexp_full_match(sls_order_dt, '[0-9]{8}') THEN CAST(try_strptime(sls_order_dt, '%Y%m%d') AS DATE) END AS sls_order_dt,
         CASE WHEN regexp_full_match(sls_ship_dt, '[0-9]{8}') THEN CAST(try_strptime(sls_ship_dt, '%Y%m%d') AS DATE) END AS sls_ship_dt,
         CASE WHEN regexp_full_match(sls_due_dt, '[0-9]{8}') THEN CAST(try_strptime(sls_due_dt, '%Y%m%d') AS DATE) END AS sls_due_dt,
         abs(CAST(sls_sales AS BIGINT)) AS s,
         abs(CAST(sls_quantity AS BIGINT)) AS q,
         abs(CAST(sls_price AS BIGINT)) AS p
  FROM crm_sales_details
),
silver_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
         TRY_CAST(coalesce(s, q * p) AS INTEGER) AS sls_sales,
         CAST(coalesce(q, CASE WHEN p <> 0 AND s % p = 0 THEN s // p END) AS INTEGER) AS sls_quantity,
         CAST(coalesce(p, CASE WHEN q <> 0 AND s % q = 0 THEN s // q END) AS INTEGER) AS sls_price
  FROM sales_abs
),
silver_demographics AS (
  SELECT cid,
         CASE WHEN regexp_full_match(regexp_replace(cid, '^(NAS)*AW0*', ''), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(cid, '^(NAS)*AW0*', '') AS INTEGER) END AS cid_clean,
         CASE WHEN regexp_full_match(trim(bdate, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(trim(bdate, ' '), '%Y-%m-%d') AS DATE) END AS bdate,
         CASE WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
              WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
              ELSE nullif(trim(gen, ' '), '') END AS gen
  FROM erp_cust_az12
),
silver_locations AS (
  SELECT cid,
         CASE WHEN regexp_full_match(regexp_replace(cid, '^AW-0*', ''), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(cid, '^AW-0*', '') AS INTEGER) END AS cid_clean,
         CASE WHEN upper(trim(cntry, ' ')) IN ('USA', 'UNITED STATES', 'US') THEN 'United States'
              WHEN upper(trim(cntry, ' ')) IN ('GERMANY', 'DE') THEN 'Germany'
              ELSE nullif(trim(cntry, ' '), '') END AS cntry
  FROM erp_loc_a101
),
silver_categories AS (
  SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY crm_key_1 ASC NULLS LAST, erp_key_1 ASC NULLS LAST,
                                 erp_key_2 ASC NULLS LAST, birth_date ASC NULLS LAST,
                                 gender ASC NULLS LAST, country ASC NULLS LAST) AS BIGINT) AS surrogate_key,
         *
  FROM (
    SELECT c.cst_id AS crm_key_1, c.cst_key AS crm_key_2, d.cid AS erp_key_1, l.cid AS erp_key_2,
           c.cst_firstname AS first_name, c.cst_lastname AS last_name,
           c.cst_marital_status AS marital_status,
           CASE WHEN d.gen IS NULL OR c.cst_gndr = d.gen THEN c.cst_gndr
                WHEN c.cst_gndr IS NULL THEN d.gen END AS gender,
           c.cst_create_date AS create_date, d.bdate AS birth_date, l.cntry AS country
    FROM silver_customers c
    LEFT JOIN silver_demographics d ON d.cid_clean = c.cst_id
    LEFT JOIN silver_locations l ON l.cid_clean = c.cst_id)
),
current_products AS (
  SELECT * FROM silver_products
  QUALIFY coalesce(prd_end_dt, DATE '9999-12-31')
        = max(coalesce(prd_end_dt, DATE '9999-12-31')) OVER (PARTITION BY prd_key)
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY crm_key_2 ASC NULLS LAST, crm_key_1 ASC NULLS LAST) AS BIGINT) AS surrogate_key,
         *
  FROM (
    SELECT p.prd_id AS crm_key_1, p.prd_key AS crm_key_2, p.prd_clean_key AS crm_key_3,
           p.prd_nm AS name, p.prd_cost AS cost, p.prd_line AS line, p.prd_start_dt AS start_date,
           p.prd_cat AS category_key, g.cat AS category_name, g.subcat AS subcategory_name,
           g.maintenance AS category_maintenance
    FROM current_products p
    LEFT JOIN silver_categories g ON g.id = p.prd_cat)
),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, dc.surrogate_key AS customer_key, dp.surrogate_key AS product_key,
         s.sls_order_dt AS order_date, s.sls_ship_dt AS ship_date, s.sls_due_dt AS due_date,
         s.sls_sales AS revenue, s.sls_quantity AS quantity_sold, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_customer dc ON dc.crm_key_1 = s.sls_cust_id
  LEFT JOIN dim_product dp ON dp.crm_key_3 = s.sls_prd_key
),

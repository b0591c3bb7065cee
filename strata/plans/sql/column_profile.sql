SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, count(*) AS rows, count(*) - count(cst_id) AS nulls, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS padded, count(DISTINCT cst_id) AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, count(*) AS rows, count(*) - count(cst_key) AS nulls, CAST(count(*) FILTER (WHERE trim(cst_key, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(cst_key, ' ') <> '' AND (cst_key LIKE ' %' OR cst_key LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT cst_key) AS distinct_values, CAST(max(length(cst_key)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, count(*) AS rows, count(*) - count(cst_firstname) AS nulls, CAST(count(*) FILTER (WHERE trim(cst_firstname, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(cst_firstname, ' ') <> '' AND (cst_firstname LIKE ' %' OR cst_firstname LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT cst_firstname) AS distinct_values, CAST(max(length(cst_firstname)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, count(*) AS rows, count(*) - count(cst_lastname) AS nulls, CAST(count(*) FILTER (WHERE trim(cst_lastname, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(cst_lastname, ' ') <> '' AND (cst_lastname LIKE ' %' OR cst_lastname LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT cst_lastname) AS distinct_values, CAST(max(length(cst_lastname)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, count(*) AS rows, count(*) - count(cst_marital_status) AS nulls, CAST(count(*) FILTER (WHERE trim(cst_marital_status, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(cst_marital_status, ' ') <> '' AND (cst_marital_status LIKE ' %' OR cst_marital_status LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT cst_marital_status) AS distinct_values, CAST(max(length(cst_marital_status)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, count(*) AS rows, count(*) - count(cst_gndr) AS nulls, CAST(count(*) FILTER (WHERE trim(cst_gndr, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(cst_gndr, ' ') <> '' AND (cst_gndr LIKE ' %' OR cst_gndr LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT cst_gndr) AS distinct_values, CAST(max(length(cst_gndr)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_cust_info' AS table_name, 'cst_create_date' AS column_name, count(*) AS rows, count(*) - count(cst_create_date) AS nulls, CAST(count(*) FILTER (WHERE trim(cst_create_date, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(cst_create_date, ' ') <> '' AND (cst_create_date LIKE ' %' OR cst_create_date LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT cst_create_date) AS distinct_values, CAST(max(length(cst_create_date)) AS INTEGER) AS max_length FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_id' AS column_name, count(*) AS rows, count(*) - count(prd_id) AS nulls, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS padded, count(DISTINCT prd_id) AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, count(*) AS rows, count(*) - count(prd_key) AS nulls, CAST(count(*) FILTER (WHERE trim(prd_key, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(prd_key, ' ') <> '' AND (prd_key LIKE ' %' OR prd_key LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT prd_key) AS distinct_values, CAST(max(length(prd_key)) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, count(*) AS rows, count(*) - count(prd_nm) AS nulls, CAST(count(*) FILTER (WHERE trim(prd_nm, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(prd_nm, ' ') <> '' AND (prd_nm LIKE ' %' OR prd_nm LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT prd_nm) AS distinct_values, CAST(max(length(prd_nm)) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_cost' AS column_name, count(*) AS rows, count(*) - count(prd_cost) AS nulls, CAST(count(*) FILTER (WHERE trim(prd_cost, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(prd_cost, ' ') <> '' AND (prd_cost LIKE ' %' OR prd_cost LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT prd_cost) AS distinct_values, CAST(max(length(prd_cost)) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, count(*) AS rows, count(*) - count(prd_line) AS nulls, CAST(count(*) FILTER (WHERE trim(prd_line, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(prd_line, ' ') <> '' AND (prd_line LIKE ' %' OR prd_line LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT prd_line) AS distinct_values, CAST(max(length(prd_line)) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_start_dt' AS column_name, count(*) AS rows, count(*) - count(prd_start_dt) AS nulls, CAST(count(*) FILTER (WHERE trim(prd_start_dt, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(prd_start_dt, ' ') <> '' AND (prd_start_dt LIKE ' %' OR prd_start_dt LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT prd_start_dt) AS distinct_values, CAST(max(length(prd_start_dt)) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_end_dt' AS column_name, count(*) AS rows, count(*) - count(prd_end_dt) AS nulls, CAST(count(*) FILTER (WHERE trim(prd_end_dt, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(prd_end_dt, ' ') <> '' AND (prd_end_dt LIKE ' %' OR prd_end_dt LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT prd_end_dt) AS distinct_values, CAST(max(length(prd_end_dt)) AS INTEGER) AS max_length FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, count(*) AS rows, count(*) - count(sls_ord_num) AS nulls, CAST(count(*) FILTER (WHERE trim(sls_ord_num, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(sls_ord_num, ' ') <> '' AND (sls_ord_num LIKE ' %' OR sls_ord_num LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT sls_ord_num) AS distinct_values, CAST(max(length(sls_ord_num)) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, count(*) AS rows, count(*) - count(sls_prd_key) AS nulls, CAST(count(*) FILTER (WHERE trim(sls_prd_key, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(sls_prd_key, ' ') <> '' AND (sls_prd_key LIKE ' %' OR sls_prd_key LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT sls_prd_key) AS distinct_values, CAST(max(length(sls_prd_key)) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_cust_id' AS column_name, count(*) AS rows, count(*) - count(sls_cust_id) AS nulls, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS padded, count(DISTINCT sls_cust_id) AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_order_dt' AS column_name, count(*) AS rows, count(*) - count(sls_order_dt) AS nulls, CAST(count(*) FILTER (WHERE trim(sls_order_dt, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(sls_order_dt, ' ') <> '' AND (sls_order_dt LIKE ' %' OR sls_order_dt LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT sls_order_dt) AS distinct_values, CAST(max(length(sls_order_dt)) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ship_dt' AS column_name, count(*) AS rows, count(*) - count(sls_ship_dt) AS nulls, CAST(count(*) FILTER (WHERE trim(sls_ship_dt, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(sls_ship_dt, ' ') <> '' AND (sls_ship_dt LIKE ' %' OR sls_ship_dt LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT sls_ship_dt) AS distinct_values, CAST(max(length(sls_ship_dt)) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_due_dt' AS column_name, count(*) AS rows, count(*) - count(sls_due_dt) AS nulls, CAST(count(*) FILTER (WHERE trim(sls_due_dt, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(sls_due_dt, ' ') <> '' AND (sls_due_dt LIKE ' %' OR sls_due_dt LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT sls_due_dt) AS distinct_values, CAST(max(length(sls_due_dt)) AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_sales' AS column_name, count(*) AS rows, count(*) - count(sls_sales) AS nulls, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS padded, count(DISTINCT sls_sales) AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_quantity' AS column_name, count(*) AS rows, count(*) - count(sls_quantity) AS nulls, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS padded, count(DISTINCT sls_quantity) AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_price' AS column_name, count(*) AS rows, count(*) - count(sls_price) AS nulls, CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS padded, count(DISTINCT sls_price) AS distinct_values, CAST(NULL AS INTEGER) AS max_length FROM crm_sales_details
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, count(*) AS rows, count(*) - count(cid) AS nulls, CAST(count(*) FILTER (WHERE trim(cid, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(cid, ' ') <> '' AND (cid LIKE ' %' OR cid LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT cid) AS distinct_values, CAST(max(length(cid)) AS INTEGER) AS max_length FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'bdate' AS column_name, count(*) AS rows, count(*) - count(bdate) AS nulls, CAST(count(*) FILTER (WHERE trim(bdate, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(bdate, ' ') <> '' AND (bdate LIKE ' %' OR bdate LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT bdate) AS distinct_values, CAST(max(length(bdate)) AS INTEGER) AS max_length FROM erp_cust_az12
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, count(*) AS rows, count(*) - count(gen) AS nulls, CAST(count(*) FILTER (WHERE trim(gen, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(gen, ' ') <> '' AND (gen LIKE ' %' OR gen LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT gen) AS distinct_values, CAST(max(length(gen)) AS INTEGER) AS max_length FROM erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, count(*) AS rows, count(*) - count(cid) AS nulls, CAST(count(*) FILTER (WHERE trim(cid, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(cid, ' ') <> '' AND (cid LIKE ' %' OR cid LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT cid) AS distinct_values, CAST(max(length(cid)) AS INTEGER) AS max_length FROM erp_loc_a101
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, count(*) AS rows, count(*) - count(cntry) AS nulls, CAST(count(*) FILTER (WHERE trim(cntry, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(cntry, ' ') <> '' AND (cntry LIKE ' %' OR cntry LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT cntry) AS distinct_values, CAST(max(length(cntry)) AS INTEGER) AS max_length FROM erp_loc_a101
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) - count(id) AS nulls, CAST(count(*) FILTER (WHERE trim(id, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(id, ' ') <> '' AND (id LIKE ' %' OR id LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT id) AS distinct_values, CAST(max(length(id)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, count(*) AS rows, count(*) - count(cat) AS nulls, CAST(count(*) FILTER (WHERE trim(cat, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(cat, ' ') <> '' AND (cat LIKE ' %' OR cat LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT cat) AS distinct_values, CAST(max(length(cat)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, count(*) AS rows, count(*) - count(subcat) AS nulls, CAST(count(*) FILTER (WHERE trim(subcat, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(subcat, ' ') <> '' AND (subcat LIKE ' %' OR subcat LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT subcat) AS distinct_values, CAST(max(length(subcat)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, count(*) AS rows, count(*) - count(maintenance) AS nulls, CAST(count(*) FILTER (WHERE trim(maintenance, ' ') = '') AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE trim(maintenance, ' ') <> '' AND (maintenance LIKE ' %' OR maintenance LIKE '% ')) AS BIGINT) AS padded, count(DISTINCT maintenance) AS distinct_values, CAST(max(length(maintenance)) AS INTEGER) AS max_length FROM erp_px_cat_g1v2

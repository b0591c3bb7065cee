SELECT sls_order_dt, sls_ship_dt, sls_due_dt FROM crm_sales_details
WHERE length(sls_order_dt) <> 8 OR length(sls_ship_dt) <> 8 OR length(sls_due_dt) <> 8

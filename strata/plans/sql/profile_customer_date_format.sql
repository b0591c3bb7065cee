SELECT * FROM crm_cust_info
WHERE cst_create_date IS NOT NULL AND NOT regexp_full_match(cst_create_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')

SELECT bdate FROM erp_cust_az12
WHERE bdate IS NOT NULL AND NOT regexp_full_match(bdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')

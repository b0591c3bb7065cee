SELECT * FROM crm_prd_info
WHERE (prd_start_dt IS NOT NULL AND NOT regexp_full_match(prd_start_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
   OR (prd_end_dt IS NOT NULL AND NOT regexp_full_match(prd_end_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))

SELECT * FROM crm_prd_info WHERE prd_key IN (
  SELECT prd_key FROM crm_prd_info GROUP BY prd_key HAVING count(*) > 1)

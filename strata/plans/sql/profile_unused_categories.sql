SELECT id FROM erp_px_cat_g1v2
WHERE id IS NOT NULL AND id NOT IN (SELECT regexp_replace(substr(prd_key, 1, 5), '^([^-]*)-', '\1_') FROM crm_prd_info)

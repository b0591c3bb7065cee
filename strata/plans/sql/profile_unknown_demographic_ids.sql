SELECT cid_clean FROM silver_demographics
WHERE cid_clean IS NOT NULL AND cid_clean NOT IN (SELECT cst_id FROM silver_customers)

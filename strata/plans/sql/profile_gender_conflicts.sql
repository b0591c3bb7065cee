SELECT c.cst_id, c.cst_gndr, d.cid, d.gen
FROM silver_customers c JOIN silver_demographics d ON d.cid_clean = c.cst_id
WHERE c.cst_gndr IS NOT NULL AND d.gen IS NOT NULL AND c.cst_gndr <> d.gen

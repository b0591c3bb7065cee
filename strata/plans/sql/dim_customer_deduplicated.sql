dedup_demographics AS (
  SELECT cid_clean, cid, bdate, gen, count(*) OVER (PARTITION BY cid_clean) AS matches
  FROM silver_demographics
  WHERE cid_clean IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cid_clean
                             ORDER BY bdate IS NULL, gen IS NULL, cid ASC NULLS LAST,
                                      bdate ASC NULLS LAST, gen ASC NULLS LAST) = 1
),
dedup_locations AS (
  SELECT cid_clean, cid, cntry, count(*) OVER (PARTITION BY cid_clean) AS matches
  FROM silver_locations
  WHERE cid_clean IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cid_clean
                             ORDER BY cntry IS NULL, cid ASC NULLS LAST, cntry ASC NULLS LAST) = 1
)
SELECT CAST(row_number() OVER (ORDER BY c.cst_id) AS BIGINT) AS surrogate_key,
       c.cst_id AS crm_key_1, c.cst_key AS crm_key_2, d.cid AS erp_key_1, l.cid AS erp_key_2,
       c.cst_firstname AS first_name, c.cst_lastname AS last_name,
       c.cst_marital_status AS marital_status,
       CASE WHEN d.gen IS NULL OR c.cst_gndr = d.gen THEN c.cst_gndr
            WHEN c.cst_gndr IS NULL THEN d.gen END AS gender,
       c.cst_create_date AS create_date, d.bdate AS birth_date, l.cntry AS country,
       CAST(coalesce(d.matches, 0) AS BIGINT) AS demographic_matches,
       CAST(coalesce(l.matches, 0) AS BIGINT) AS location_matches
FROM silver_customers c
LEFT JOIN dedup_demographics d ON d.cid_clean = c.cst_id
LEFT JOIN dedup_locations l ON l.cid_clean = c.cst_id
WHERE c.cst_id IS NOT NULL

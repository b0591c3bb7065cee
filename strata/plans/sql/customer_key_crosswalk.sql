SELECT source, raw_key, max(number) AS number, count(*) AS rows,
       coalesce(max(number) IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL), false) AS in_crm
FROM (
  SELECT 'crm_id' AS source, CAST(cst_id AS VARCHAR) AS raw_key, CAST(cst_id AS BIGINT) AS number FROM crm_cust_info
  UNION ALL
  SELECT 'crm_key', cst_key,
         CASE WHEN regexp_full_match(regexp_replace(cst_key, '^AW0*', ''), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(cst_key, '^AW0*', '') AS BIGINT) END
  FROM crm_cust_info
  UNION ALL
  SELECT 'erp_demographics', cid, CAST(cid_clean AS BIGINT) FROM silver_demographics
  UNION ALL
  SELECT 'erp_location', cid, CAST(cid_clean AS BIGINT) FROM silver_locations)
WHERE raw_key IS NOT NULL
GROUP BY source, raw_key

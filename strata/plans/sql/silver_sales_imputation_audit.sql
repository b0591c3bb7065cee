audit_fixed AS (
  SELECT sls_sales AS raw_sales, sls_quantity AS raw_quantity, sls_price AS raw_price,
         TRY_CAST(abs(CAST(sls_sales AS BIGINT)) AS INTEGER) AS s,
         TRY_CAST(abs(CAST(sls_quantity AS BIGINT)) AS INTEGER) AS q,
         TRY_CAST(abs(CAST(sls_price AS BIGINT)) AS INTEGER) AS p
  FROM crm_sales_details
),
audit_lines AS (
  SELECT raw_sales, raw_quantity, raw_price, s, q, p,
         coalesce(s, TRY_CAST(CAST(q AS BIGINT) * p AS INTEGER)) AS silver_sales,
         coalesce(q, CASE WHEN p <> 0 AND s % p = 0 THEN CAST(s // p AS INTEGER) END) AS silver_quantity,
         coalesce(p, CASE WHEN q <> 0 AND s % q = 0 THEN CAST(s // q AS INTEGER) END) AS silver_price
  FROM audit_fixed
),
audit_flags AS (
  SELECT *, CAST(silver_sales AS BIGINT) = CAST(silver_quantity AS BIGINT) * CAST(silver_price AS BIGINT) AS consistent
  FROM audit_lines
)
SELECT 'sales' AS measure, count(*) AS lines,
       count_if(s IS NULL) AS missing, count_if(raw_sales < 0) AS negated,
       count_if(s IS NULL AND silver_sales IS NOT NULL) AS filled,
       count_if(silver_sales IS NULL) AS unfilled,
       count_if(s IS NULL AND silver_sales IS NOT NULL AND consistent) AS filled_consistent
FROM audit_flags
UNION ALL
SELECT 'quantity', count(*),
       count_if(q IS NULL), count_if(raw_quantity < 0),
       count_if(q IS NULL AND silver_quantity IS NOT NULL),
       count_if(silver_quantity IS NULL),
       count_if(q IS NULL AND silver_quantity IS NOT NULL AND consistent)
FROM audit_flags
UNION ALL
SELECT 'price', count(*),
       count_if(p IS NULL), count_if(raw_price < 0),
       count_if(p IS NULL AND silver_price IS NOT NULL),
       count_if(silver_price IS NULL),
       count_if(p IS NULL AND silver_price IS NOT NULL AND consistent)
FROM audit_flags

SELECT prd_cost FROM crm_prd_info
WHERE prd_cost IS NOT NULL AND (
  NOT regexp_full_match(trim(prd_cost, ' '), '-?[0-9]+')
  OR TRY_CAST(trim(prd_cost, ' ') AS INTEGER) IS NULL
  OR TRY_CAST(trim(prd_cost, ' ') AS INTEGER) < 0)

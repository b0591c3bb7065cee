SELECT (100.0 * avg(CASE WHEN e < s THEN 1.0 ELSE 0.0 END))::DOUBLE AS pct FROM product_base

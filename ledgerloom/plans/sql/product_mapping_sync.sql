SELECT *, NULL::BIGINT AS insert_order FROM product_mapping
UNION ALL
SELECT product_name, NULL, row_number() OVER (ORDER BY encode(product_name))
FROM (SELECT product_name FROM receipt_lines EXCEPT SELECT product_name FROM product_mapping)
WHERE product_name IS NOT NULL

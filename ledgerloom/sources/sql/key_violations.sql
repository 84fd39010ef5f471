-- uses: export_members
SELECT
    'trades' AS table_name, account_id, if(id IS NULL, 'missing', 'repeated') AS problem,
    id::VARCHAR AS key_text, count(*) AS row_count
FROM export_members
GROUP BY account_id, id
HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'bank_mapping', account_id, 'missing', category, count(*)
FROM bank_operations WHERE description IS NULL GROUP BY account_id, category
UNION ALL
SELECT 'product_mapping', account_id, 'missing', NULL, count(*)
FROM receipt_lines WHERE product_name IS NULL GROUP BY account_id

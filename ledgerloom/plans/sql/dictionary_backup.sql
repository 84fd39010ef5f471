WITH entries AS (
    SELECT
        'bank_mapping' AS table_name, [category, description] AS key, [approved::VARCHAR] AS flags,
        [custom_category, custom_category_group] AS labels
    FROM bank_mapping
    UNION ALL
    SELECT 'product_mapping', [product_name], [], [custom_category] FROM product_mapping
), literals AS (
    SELECT
        table_name,
        ['''' || replace(text, '''', '''''') || '''' FOR text IN key] || flags
            || ['''' || replace(text, '''', '''''') || '''' FOR text IN labels] AS items
    FROM entries
)
SELECT
    table_name,
    'INSERT INTO ' || table_name || ' VALUES ('
        || array_to_string([coalesce(item, 'NULL') FOR item IN items], ', ') || ');' AS statement
FROM literals

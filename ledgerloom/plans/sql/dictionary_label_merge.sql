WITH entries AS (
    SELECT *, trim(regexp_replace(lower(description), '[\s\pZ]+', ' ', 'g')) AS plain FROM bank_mapping
)
SELECT DISTINCT ON (e.category, e.description)
    e.category, e.description, e.approved,
    coalesce(d.custom_category, e.custom_category) AS custom_category,
    coalesce(d.custom_category_group, e.custom_category_group) AS custom_category_group,
    d.description AS donor_description
FROM entries e
LEFT JOIN entries d
    ON d.category = e.category AND d.plain = e.plain AND coalesce(e.custom_category, e.custom_category_group) IS NULL
    AND d.approved AND d.custom_category IS NOT NULL AND d.custom_category_group IS NOT NULL
ORDER BY e.category, e.description, d.description

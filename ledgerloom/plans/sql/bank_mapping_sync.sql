SELECT category, description, approved, custom_category, custom_category_group
FROM bank_mapping
FULL JOIN (SELECT DISTINCT category, description FROM bank_operations WHERE description IS NOT NULL)
    USING (category, description)

SELECT
    category, description, count(*) AS operation_count,
    min(operation_time) AS first_seen, max(operation_time) AS last_seen
FROM bank_operations ANTI JOIN bank_mapping USING (category, description)
WHERE description IS NOT NULL
GROUP BY ALL

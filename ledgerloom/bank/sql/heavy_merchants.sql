SELECT category, description, count(*) AS operation_estimate, (sum(count(*)) OVER ())::BIGINT AS total_count
FROM bank_operations
WHERE description IS NOT NULL
GROUP BY category, description
QUALIFY operation_estimate * 1000 >= total_count

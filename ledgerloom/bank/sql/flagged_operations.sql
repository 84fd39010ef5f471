-- Every operation, with whether one of the default exclusions applies to it.
SELECT
    *,
    CASE category
        WHEN 'Переводы/иб' THEN description IS NOT DISTINCT FROM 'Перевод себе'
        WHEN 'Наличные' THEN coalesce(operation_time BETWEEN '2024-03-02 00:00:00' AND '2024-03-04 00:00:00', true)
        WHEN 'Вклад' THEN coalesce(operation_time::DATE = '2024-03-06', true)
        ELSE false
    END AS is_excluded
FROM bank_operations

WITH attempts AS (
    SELECT
        *,
        operation_time > lag(operation_time) OVER (PARTITION BY account_id, card ORDER BY operation_time)
            + INTERVAL 600 SECOND AS after_pause
    FROM (SELECT DISTINCT account_id, card, operation_time FROM bank_operations WHERE status = 'FAILED')
    WHERE card IS NOT NULL AND operation_time IS NOT NULL
)
SELECT account_id, card, min(operation_time) AS first_time, max(operation_time) AS last_time, count(*) AS attempt_count
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY account_id, card ORDER BY operation_time) AS burst
    FROM attempts
)
GROUP BY account_id, card, burst
HAVING attempt_count >= 3

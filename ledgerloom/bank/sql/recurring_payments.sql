-- uses: debits
WITH days AS (
    SELECT DISTINCT account_id, category, description, payment_currency, payment_amount, operation_time::DATE AS day
    FROM debits
    WHERE operation_time IS NOT NULL AND description IS NOT NULL AND payment_currency IS NOT NULL
), gaps AS (
    SELECT
        *,
        day - lag(day) OVER (
            PARTITION BY account_id, category, description, payment_currency, payment_amount ORDER BY day
        ) AS gap
    FROM days
)
SELECT
    account_id, category, description, payment_currency, payment_amount,
    count(*) AS day_count, min(day) AS first_day, max(day) AS last_day,
    (max(day) + INTERVAL 1 MONTH)::DATE AS next_due, max(day) >= DATE '2024-11-26' AS is_active
FROM gaps
GROUP BY ALL
HAVING day_count >= 4 AND 4 * count(*) FILTER (gap BETWEEN 26 AND 35) >= 3 * count(gap)

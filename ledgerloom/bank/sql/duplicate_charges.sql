-- uses: debits
WITH charges AS (
    SELECT
        account_id, card, category, description, payment_currency, amount, operation_time,
        lag(operation_time) OVER (
            PARTITION BY account_id, card, category, description, payment_currency, amount ORDER BY operation_time
        ) AS charged_before
    FROM debits
    WHERE card IS NOT NULL AND description IS NOT NULL AND operation_time IS NOT NULL
)
SELECT * EXCLUDE (charged_before), min(charged_before) AS previous_time, count(*) AS extra_charges
FROM charges
WHERE operation_time <= charged_before + INTERVAL 10 MINUTE
GROUP BY ALL

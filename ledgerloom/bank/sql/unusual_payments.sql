-- uses: debits
SELECT
    account_id, operation_time, category, description, payment_currency, amount,
    count(*) OVER history AS history_count, avg(amount) OVER history AS history_mean
FROM debits
WHERE operation_time IS NOT NULL AND payment_currency IS NOT NULL
WINDOW history AS (
    PARTITION BY account_id, category, payment_currency ORDER BY operation_time::DATE
    RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY history_count >= 10 AND amount::DECIMAL(28, 6) * history_count > 5 * sum(amount) OVER history

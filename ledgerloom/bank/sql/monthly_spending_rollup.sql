-- uses: bank_outcome
WITH payments AS (
    SELECT
        account_id, date_trunc('month', operation_time)::DATE AS month_start, payment_currency,
        custom_category_group, custom_category, -payment_amount AS amount,
        sum(amount) OVER (PARTITION BY account_id, month_start, payment_currency) AS month_total
    FROM bank_outcome
), at_each_grain AS (
    SELECT 'category' AS grain, * FROM payments
    UNION ALL SELECT 'group', * REPLACE (NULL AS custom_category) FROM payments
    UNION ALL SELECT 'total', * REPLACE (NULL AS custom_category, NULL AS custom_category_group) FROM payments
)
SELECT
    account_id, month_start, payment_currency, grain, custom_category_group, custom_category,
    sum(amount)::DECIMAL(28, 6) AS spent, count(*) AS operation_count, sum(amount) / max(month_total) AS month_share
FROM at_each_grain
GROUP BY ALL

-- uses: debits
-- What spending_segments groups and spending_forecast predicts.
SELECT
    account_id, category, sum(amount)::DOUBLE AS spent, min(operation_time) AS first_time,
    coalesce(sum(amount) FILTER (strftime(operation_time, '%Y-%m') = '2024-11'), 0)::DOUBLE AS november,
    coalesce(sum(amount) FILTER (strftime(operation_time, '%Y-%m') = '2024-12'), 0) AS december
FROM debits
WHERE payment_currency = 'RUB'
GROUP BY ALL

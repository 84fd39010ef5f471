-- uses: debits
-- All amounts of each group that spending_quantiles summarises, in order.
SELECT
    category, payment_currency, date_trunc('month', operation_time)::DATE AS month_start,
    list(amount ORDER BY amount) AS amounts
FROM debits
GROUP BY ALL

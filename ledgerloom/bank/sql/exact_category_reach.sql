-- uses: debits
-- The true numbers that category_reach estimates.
SELECT
    category, date_trunc('month', operation_time)::DATE AS month_start, count(*) AS debit_count,
    count(DISTINCT account_id) AS account_count, count(DISTINCT description) AS merchant_count
FROM debits
WHERE operation_time IS NOT NULL
GROUP BY category, ROLLUP (month_start)

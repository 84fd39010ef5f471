-- uses: debits, conversion_factors
SELECT *, paid - market_cost AS markup, markup / market_cost AS markup_rate
FROM (
    SELECT
        account_id, date_trunc('month', operation_time)::DATE AS month_start, payment_currency,
        count(*) AS operation_count, sum(amount)::DECIMAL(28, 6) AS paid, sum(-operation_amount * factor) AS market_cost
    FROM debits
    ASOF JOIN conversion_factors
        ON operation_currency = source AND payment_currency = target AND operation_time >= utc_time
    WHERE operation_amount < 0 AND factor > 0
    GROUP BY ALL
)

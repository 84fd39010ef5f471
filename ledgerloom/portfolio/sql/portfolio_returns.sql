-- uses: position_valuation
WITH days AS (
    SELECT
        t.account_id, t.currency, t.value_date,
        sum(t.total - y.total) AS gain, sum(y.current_value + t.outcome - y.outcome) AS base
    FROM position_valuation t
    LEFT JOIN position_valuation y
        ON y.account_id = t.account_id AND y.ticker = t.ticker AND y.original_currency = t.original_currency
        AND y.currency = t.currency AND y.value_date = t.value_date - 1
        AND t.total + y.total IS NOT NULL AND least(t.current_price, y.current_price) > 0 AND y.quantity >= 0
    WHERE t.currency IN ('RUB', 'USD')
    GROUP BY ALL
), grown AS (
    SELECT
        account_id, currency, value_date, CASE WHEN base > 0.01 THEN gain / base ELSE 0 END AS daily_return,
        product(1 + daily_return) OVER (PARTITION BY account_id, currency ORDER BY value_date) AS growth
    FROM days
)
SELECT *, growth / max(growth) OVER (PARTITION BY account_id, currency ORDER BY value_date) - 1 AS drawdown FROM grown

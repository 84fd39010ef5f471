-- uses: position_valuation, price_asof, conversion_factors
WITH holdings AS (
    SELECT DISTINCT ON (account_id, ticker) account_id, ticker, original_currency, current_value
    FROM position_valuation
    WHERE value_date = DATE '2024-12-31' AND currency = 'RUB' AND current_value <> 0
    ORDER BY account_id, ticker, original_currency
), weekdays AS (
    SELECT day::DATE AS value_date
    FROM generate_series(DATE '2023-12-29', DATE '2024-12-31', INTERVAL 1 DAY) AS days(day)
    WHERE isodow(day) <= 5
), priced AS (
    SELECT *, close_price * CASE original_currency WHEN 'RUB' THEN 1 ELSE factor END AS price
    FROM (FROM holdings CROSS JOIN weekdays LEFT JOIN price_asof USING (ticker, value_date))
    ASOF LEFT JOIN conversion_factors ON original_currency = source AND value_date + TIME '23:59:59' >= utc_time
), losses AS (
    SELECT
        account_id, sum(current_value) AS value_rub,
        -sum(current_value * CASE WHEN price > 0 AND earlier > 0 THEN price / earlier - 1 ELSE 0 END) AS loss
    FROM (SELECT *, lag(price) OVER (PARTITION BY account_id, ticker ORDER BY value_date) AS earlier FROM priced)
    WHERE year(value_date) = 2024
    GROUP BY account_id, value_date
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY loss DESC) <= 14
)
SELECT
    account_id, max(value_rub) AS value_rub,
    max(loss) AS worst_loss, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
FROM losses
GROUP BY account_id

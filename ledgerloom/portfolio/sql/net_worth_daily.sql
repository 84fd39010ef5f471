-- uses: date_spine, position_valuation, cash_effects, conversion_factors
WITH securities AS (
    SELECT account_id, value_date, sum(current_value) AS worth
    FROM (
        FROM position_valuation WHERE currency = 'RUB'
        QUALIFY original_currency = min(original_currency) OVER (PARTITION BY account_id, ticker)
    )
    GROUP BY ALL
), balances AS (
    SELECT d.account_id, value_date, currency, sum(effect) AS balance
    FROM date_spine d JOIN cash_effects c ON c.account_id = d.account_id AND trade_date <= value_date
    GROUP BY ALL
), cash AS (
    SELECT
        account_id, value_date, sum(roubles) AS worth,
        count(*) FILTER (balance <> 0 AND roubles IS NULL) AS unconverted
    FROM (
        SELECT balances.*, balance * CASE currency WHEN 'RUB' THEN 1 ELSE factor END AS roubles
        FROM balances
        ASOF LEFT JOIN conversion_factors ON currency = source AND value_date + TIME '23:59:59' >= utc_time
    )
    GROUP BY ALL
)
SELECT
    account_id, value_date, coalesce(securities.worth, 0) AS securities_rub, coalesce(cash.worth, 0) AS cash_rub,
    securities_rub + cash_rub AS net_worth_rub, unconverted::INT AS unconverted_count
FROM date_spine
LEFT JOIN securities USING (account_id, value_date)
LEFT JOIN cash USING (account_id, value_date)

-- uses: position_valuation
SELECT
    account_id, ticker, original_currency, currency, value_date, visible,
    value_date - (isodow(value_date) - 1)::INT AS wdate,
    max(visible) OVER (PARTITION BY account_id, ticker, original_currency, currency, wdate) AS visible_in_week
FROM position_valuation

-- uses: position_valuation, conversion_factors
SELECT
    account_id, ticker, usd.total AS total_usd, rub.total AS total_rub,
    total_usd * factor AS asset_gain_rub, total_rub - asset_gain_rub AS fx_gain_rub
FROM position_valuation usd
JOIN position_valuation rub USING (account_id, ticker, original_currency, value_date)
ASOF LEFT JOIN conversion_factors ON original_currency = source AND value_date + TIME '23:59:59' >= utc_time
WHERE value_date = DATE '2024-12-31' AND original_currency = 'USD' AND usd.currency = 'USD' AND rub.currency = 'RUB'
    AND usd.total IS NOT NULL AND rub.total IS NOT NULL

-- uses: utc_candles
WITH checked AS (
    SELECT
        id, account_id, t.ticker, trade_date,
        CASE trade_type WHEN 'S' THEN price WHEN 'B' THEN price::DECIMAL(20, 6) * nominal * 0.01 END AS exact_price,
        min(l) AS day_low, max(h) AS day_high
    FROM trades t LEFT JOIN utc_candles c ON t.ticker = c.ticker AND trade_date = candle_date
    WHERE t.ticker <> 'MONEY' AND trade_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    id, account_id, ticker, trade_date, exact_price::DOUBLE AS unit_price, day_low, day_high,
    CASE
        WHEN day_low IS NULL OR day_high IS NULL THEN 'no_range'
        WHEN exact_price < day_low THEN 'below'
        WHEN exact_price > day_high THEN 'above'
    END AS problem
FROM checked
WHERE exact_price IS NOT NULL AND problem IS NOT NULL

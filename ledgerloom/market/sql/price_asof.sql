-- uses: utc_candles
WITH closes AS (
    SELECT DISTINCT ON (ticker, candle_date) ticker, candle_date, candle_time, c
    FROM utc_candles
    ORDER BY ticker, candle_date, candle_time DESC, c DESC NULLS LAST
), days AS (
    SELECT ticker, unnest(generate_series(min(candle_date), DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS value_date
    FROM closes
    GROUP BY ticker
)
SELECT days.ticker, value_date, c AS close_price, candle_time
FROM days ASOF JOIN closes ON days.ticker = closes.ticker AND value_date >= candle_date

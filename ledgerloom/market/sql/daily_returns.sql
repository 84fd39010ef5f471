-- uses: utc_candles
SELECT
    ticker, candle_date, c AS close_price,
    c::DOUBLE / lag(c::DOUBLE) OVER (PARTITION BY ticker ORDER BY candle_date) - 1 AS daily_return
FROM (
    SELECT DISTINCT ON (ticker, candle_date) ticker, candle_date, c
    FROM utc_candles
    WHERE c > 0
    ORDER BY ticker, candle_date, candle_time DESC, c DESC
)

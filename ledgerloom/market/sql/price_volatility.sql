-- uses: daily_returns
SELECT
    *,
    CASE WHEN count(*) OVER recent = 20 THEN avg(close_price) OVER recent END AS average_20,
    CASE WHEN count(daily_return) OVER recent = 20 THEN stddev_samp(daily_return) OVER recent * sqrt(252) END
        AS volatility_20
FROM daily_returns
WINDOW recent AS (PARTITION BY ticker ORDER BY candle_date ROWS 19 PRECEDING)

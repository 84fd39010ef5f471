-- uses: daily_returns
WITH owned AS (
    SELECT DISTINCT account_id, ticker
    FROM trades
    WHERE operation = 'BUY' AND trade_type IN ('S', 'B') AND ticker <> 'MONEY'
), pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS account_count
    FROM owned a JOIN owned b ON a.account_id = b.account_id AND a.ticker < b.ticker
    GROUP BY ALL
    HAVING account_count >= 2
), common_days AS (
    SELECT ticker_a, ticker_b, a.daily_return AS x, b.daily_return AS y
    FROM pairs
    JOIN daily_returns a ON a.ticker = ticker_a
    JOIN daily_returns b ON b.ticker = ticker_b AND b.candle_date = a.candle_date
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT
    ticker_a, ticker_b, account_count, count(x) AS day_count,
    CASE WHEN count(x) >= 20 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM pairs LEFT JOIN common_days USING (ticker_a, ticker_b)
GROUP BY ticker_a, ticker_b, account_count

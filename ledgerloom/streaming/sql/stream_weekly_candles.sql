-- uses: utc_candles
SELECT
    ticker, date_trunc('week', candle_date)::DATE AS wdate,
    first(o ORDER BY candle_date) AS o, last(c ORDER BY candle_date) AS c,
    max(h) AS h, min(l) AS l, sum(v)::BIGINT AS v, count(*) AS day_count
FROM (
    SELECT DISTINCT ON (ticker, candle_date) *
    FROM utc_candles
    ORDER BY ticker, candle_date, candle_time DESC, c DESC, o DESC, h DESC, l DESC, v DESC
)
GROUP BY ALL

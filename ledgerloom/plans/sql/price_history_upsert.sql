-- uses: price_history_sync
SELECT * EXCLUDE (origin), make_timestamp(epoch_us(candle_time))::DATE AS candle_date, origin
FROM (SELECT *, 'fetched' AS origin FROM price_history_sync UNION ALL SELECT *, 'stored' FROM prices)
WHERE candle_time IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY ticker, candle_date
    ORDER BY origin, candle_time DESC, c DESC, o DESC, h DESC, l DESC, v DESC, candle_interval DESC
)

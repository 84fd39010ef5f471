-- uses: instrument_lookup, candles_scan
SELECT ticker, o, c, h, l, v, candle_time, candle_interval
FROM instrument_lookup JOIN candles_scan USING (figi)
WHERE make_timestamp(epoch_us(candle_time))::DATE BETWEEN started_at AND DATE '2024-12-31'

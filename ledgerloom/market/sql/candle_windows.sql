-- uses: ticker_start_dates
WITH RECURSIVE starts AS (
    SELECT ticker, started_at AS range_start FROM ticker_start_dates
    UNION ALL
    SELECT ticker, (range_start + INTERVAL 1 YEAR)::DATE FROM starts WHERE range_start < DATE '2025-01-01'
)
SELECT ticker, range_start, least((range_start + INTERVAL 1 YEAR)::DATE, DATE '2025-01-01') AS range_end
FROM starts
WHERE range_start < DATE '2025-01-01'

-- uses: series_grid, trade_effects
SELECT
    g.*, sum(quantity)::DECIMAL(28, 6) AS quantity,
    sum(spent) AS spent, sum(fees) AS fees, sum(got) AS got, sum(divs) AS divs,
    sum((trade_date = value_date)::INT)::BIGINT AS operations_count
FROM series_grid g
LEFT JOIN trade_effects e
    ON e.account_id = g.account_id AND e.ticker = g.ticker AND trade_date <= value_date
    AND e.original_currency IS NOT DISTINCT FROM g.original_currency AND e.currency IS NOT DISTINCT FROM g.currency
GROUP BY ALL

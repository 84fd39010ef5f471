SELECT account_id, unnest(generate_series(min(trade_date), DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS value_date
FROM trades
GROUP BY account_id

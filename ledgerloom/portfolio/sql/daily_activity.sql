WITH named AS (
    SELECT *, unnest(list_distinct([ticker, asset])) AS security, operation || ' ' || trade_type AS kind
    FROM trades
    WHERE trade_date IS NOT NULL
)
SELECT
    account_id, security AS ticker, trade_date, count(*) AS operations_count,
    sum(quantity * CASE kind WHEN 'BUY S' THEN 1 WHEN 'BUY B' THEN 1 WHEN 'SELL S' THEN -1 END)::DECIMAL(28, 6)
        AS quantity,
    sum(price::DOUBLE * named.quantity * CASE kind WHEN 'BUY S' THEN 1 WHEN 'BUY B' THEN nominal / 100 END) AS spent,
    sum(fee::DOUBLE) AS fees,
    sum(price::DOUBLE * named.quantity) FILTER (kind = 'SELL S') AS got,
    sum(price::DOUBLE) FILTER (kind = 'BUY D') AS divs
FROM named
GROUP BY account_id, security, trade_date

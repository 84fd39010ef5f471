SELECT ticker, min(trade_date) AS started_at FROM trades WHERE ticker NOT IN ('MONEY', 'USD000UTSTOM') GROUP BY ticker
UNION ALL
SELECT 'USD000UTSTOM', DATE '2016-01-01'

-- uses: stock_deals
WITH stretches AS (
    SELECT
        *, sum(quantity) OVER (PARTITION BY account_id, ticker, currency, operation ORDER BY deal_no) AS high,
        high - quantity AS low
    FROM stock_deals
)
SELECT
    account_id, ticker, currency, s.id AS sale_id, p.id AS purchase_id,
    (least(s.high, p.high) - greatest(s.low, p.low))::DECIMAL(28, 6) AS matched_quantity,
    matched_quantity * (p.price + p.fee / p.quantity) AS cost,
    matched_quantity * (s.price - s.fee / s.quantity) AS proceeds,
    proceeds - cost AS gain,
    (s.trade_date - p.trade_date)::INT AS holding_days
FROM stretches s JOIN stretches p USING (account_id, ticker, currency)
WHERE s.operation = 'SELL' AND p.operation = 'BUY' AND matched_quantity > 0

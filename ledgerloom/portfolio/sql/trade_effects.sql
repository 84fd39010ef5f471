-- uses: attribute_trades, conversion_factors
WITH converted AS (
    SELECT
        a.*, a.operation || ' ' || a.trade_type AS kind, t.quantity AS units, t.nominal,
        CASE WHEN original_currency = a.currency THEN 1 ELSE factor END AS rate,
        t.price * rate AS unit_price, t.fee * rate AS fees
    FROM attribute_trades a
    JOIN trades t USING (account_id, id)
    ASOF LEFT JOIN conversion_factors
        ON original_currency = source AND a.currency = target AND a.trade_date + TIME '23:59:59' >= utc_time
    WHERE a.trade_date IS NOT NULL
)
SELECT
    id, account_id, ticker, original_currency, currency, trade_date,
    CASE kind WHEN 'BUY S' THEN units WHEN 'BUY B' THEN units WHEN 'SELL S' THEN -units END AS quantity,
    unit_price * units * CASE kind WHEN 'BUY S' THEN 1 WHEN 'BUY B' THEN nominal / 100 END AS spent,
    fees,
    CASE kind WHEN 'SELL S' THEN unit_price * units END AS got,
    CASE kind WHEN 'BUY D' THEN unit_price END AS divs
FROM converted

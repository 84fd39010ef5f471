-- Each trade with what it adds to cash. Whole numbers keep a bond's three-factor product exact.
WITH units AS (
    SELECT
        *,
        (price::DECIMAL(38, 6) * 1000000)::HUGEINT * (quantity::DECIMAL(38, 6) * 1000000)::HUGEINT
            * CASE trade_type WHEN 'B' THEN (nominal::DECIMAL(38, 6) * 1000000)::HUGEINT ELSE 100000000 END
            * CASE
                WHEN operation || ' ' || trade_type IN ('BUY M', 'BUY D', 'SELL S') THEN 1
                WHEN operation || ' ' || trade_type IN ('BUY S', 'BUY B', 'SELL F', 'SELL TAX', 'SELL M') THEN -1
            END
            - (fee::DECIMAL(38, 6) * 1000000)::HUGEINT * 100000000000000 AS exact
    FROM trades
)
SELECT
    account_id, currency, trade_date,
    (sign(exact) * ((abs(exact) + 50000000000000) // 100000000000000))::DECIMAL(30, 0) * 0.000001 AS effect
FROM units

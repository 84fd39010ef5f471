-- uses: priced_coupons
WITH owed AS (
    SELECT
        account_id, bond, payment_date, coupon_amount,
        sum(CASE operation WHEN 'BUY' THEN quantity WHEN 'SELL' THEN -quantity END)::DECIMAL(28, 6) AS held_quantity
    FROM priced_coupons JOIN trades ON ticker = bond AND trade_date < payment_date
    WHERE trade_type = 'B' AND payment_date <= DATE '2024-12-31'
    GROUP BY ALL
), compared AS (
    SELECT
        account_id, bond, payment_date, held_quantity, held_quantity * coupon_amount AS expected_amount,
        (
            SELECT sum(price::DOUBLE * quantity)
            FROM trades t
            WHERE t.account_id = owed.account_id AND operation = 'BUY' AND trade_type = 'D'
                AND bond IN (ticker, asset) AND trade_date BETWEEN payment_date AND payment_date + 7
        ) AS received_amount
    FROM owed
    WHERE held_quantity > 0
)
SELECT
    *,
    CASE
        WHEN received_amount IS NULL THEN 'missing'
        WHEN abs(received_amount - expected_amount) <= 0.01 * abs(expected_amount) + 1e-9 THEN 'matched'
        ELSE 'different'
    END AS verdict
FROM compared

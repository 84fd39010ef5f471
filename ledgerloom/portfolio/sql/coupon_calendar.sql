-- uses: priced_coupons
WITH holdings AS (
    SELECT
        account_id, ticker AS bond,
        sum(CASE operation WHEN 'BUY' THEN quantity WHEN 'SELL' THEN -quantity END)::DECIMAL(28, 6) AS held_quantity
    FROM trades
    WHERE trade_type = 'B' AND trade_date <= DATE '2024-12-31'
    GROUP BY ALL
)
SELECT
    account_id, bond, payment_date, held_quantity, held_quantity * coupon_amount AS expected_amount,
    sum(expected_amount) OVER (PARTITION BY account_id, bond ORDER BY payment_date) AS expected_to_date
FROM holdings JOIN priced_coupons USING (bond)
WHERE held_quantity > 0 AND payment_date > DATE '2024-12-31'

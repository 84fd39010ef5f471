-- uses: priced_coupons
WITH days AS (
    SELECT bond, unnest(generate_series(min(payment_date), DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS value_date
    FROM bond_payments
    GROUP BY bond
)
SELECT days.bond, value_date, paid.payment_date AS previous_date, due.payment_date AS next_date, coupon_amount
FROM days
ASOF JOIN bond_payments paid ON days.bond = paid.bond AND value_date >= paid.payment_date
ASOF JOIN priced_coupons due ON days.bond = due.bond AND value_date <= due.payment_date

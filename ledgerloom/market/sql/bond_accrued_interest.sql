-- uses: coupon_period_asof, scheduled_bonds
SELECT
    bond, value_date,
    coalesce(coupon_amount * (value_date - previous_date) / nullif(next_date - previous_date, 0), 0) AS nkd
FROM coupon_period_asof JOIN scheduled_bonds USING (bond)

SELECT DISTINCT ON (bond, payment_date)
    bond, payment_date, nominal, nominal::DOUBLE * period_percent::DOUBLE / 100 AS coupon_amount
FROM bond_payments
WHERE payment_date IS NOT NULL AND nominal IS NOT NULL AND period_percent IS NOT NULL
ORDER BY bond, payment_date, nominal DESC, period_percent DESC

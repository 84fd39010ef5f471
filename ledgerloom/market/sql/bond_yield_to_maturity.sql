-- uses: priced_coupons, bond_accrued_interest, price_asof
WITH RECURSIVE flows AS (
    SELECT
        bond, payment_date, (payment_date - DATE '2024-12-31') / 365 AS years,
        coupon_amount + (nominal - lead(nominal, 1, 0) OVER (PARTITION BY bond ORDER BY payment_date)) AS paid
    FROM (SELECT DISTINCT bond, payment_date FROM bond_payments WHERE payment_date > DATE '2024-12-31')
    LEFT JOIN priced_coupons USING (bond, payment_date)
), bonds AS (
    SELECT bond, max(payment_date) AS maturity_date, close_price + nkd AS dirty_price, min(paid) AS least_paid
    FROM flows
    JOIN bond_accrued_interest a USING (bond)
    JOIN price_asof p ON ticker = bond AND p.value_date = a.value_date
    WHERE a.value_date = DATE '2024-12-31' AND close_price > 0
    GROUP BY bond, close_price, nkd
    HAVING count(paid) = count(*)
), search (bond, low, high) AS (
    SELECT bond, -0.99::DOUBLE, 10::DOUBLE
    FROM bonds JOIN flows USING (bond)
    WHERE least_paid >= 0
    GROUP BY bond, dirty_price
    HAVING dirty_price BETWEEN sum(paid / pow(11, years)) AND sum(paid / pow(0.01, years))
    UNION ALL
    SELECT bond, if(is_too_low, middle, low), if(is_too_low, high, middle)
    FROM (
        SELECT
            bond, low, high, (low + high) / 2 AS middle,
            sum(paid / pow(1 + (low + high) / 2, years)) > dirty_price AS is_too_low
        FROM search JOIN bonds USING (bond) JOIN flows USING (bond)
        WHERE high - low > 1e-12
        GROUP BY bond, low, high, dirty_price
    )
)
SELECT bond, maturity_date, dirty_price, max(low) AS annual_yield
FROM bonds LEFT JOIN search USING (bond)
GROUP BY ALL

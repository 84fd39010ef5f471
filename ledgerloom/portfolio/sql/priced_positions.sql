-- uses: running_positions, price_asof, bond_accrued_interest, conversion_factors
SELECT
    r.*, CASE WHEN original_currency = currency THEN 1 ELSE factor END AS rate,
    close_price * rate AS current_price, b.nkd * rate AS nkd
FROM running_positions r
LEFT JOIN price_asof p ON p.ticker = r.ticker AND p.value_date = r.value_date
LEFT JOIN bond_accrued_interest b ON b.bond = r.ticker AND b.value_date = r.value_date
ASOF LEFT JOIN conversion_factors
    ON original_currency = source AND currency = target AND r.value_date + TIME '23:59:59' >= utc_time

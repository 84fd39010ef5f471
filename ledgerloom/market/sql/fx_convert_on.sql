-- uses: conversion_factors
SELECT
    id, account_id, trade_date, currency,
    price * CASE currency WHEN 'RUB' THEN 1 ELSE factor END AS price_rub,
    price * CASE currency WHEN 'USD' THEN 1 ELSE factor END AS price_usd,
    fee * CASE currency WHEN 'RUB' THEN 1 ELSE factor END AS fee_rub,
    fee * CASE currency WHEN 'USD' THEN 1 ELSE factor END AS fee_usd
FROM trades
ASOF LEFT JOIN conversion_factors ON currency = source AND trade_date + TIME '23:59:59' >= utc_time

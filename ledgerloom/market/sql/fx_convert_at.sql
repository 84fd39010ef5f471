-- uses: conversion_factors
SELECT
    account_id, operation_time, payment_amount, payment_currency,
    payment_amount * CASE payment_currency WHEN 'RUB' THEN 1 ELSE factor END AS amount_rub,
    payment_amount * CASE payment_currency WHEN 'USD' THEN 1 ELSE factor END AS amount_usd
FROM bank_operations
ASOF LEFT JOIN conversion_factors ON payment_currency = source AND operation_time >= utc_time

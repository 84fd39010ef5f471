-- uses: bank_categorize, conversion_factors
WITH converted AS (
    SELECT
        account_id, date_trunc('month', operation_time)::DATE AS month_start, verdict,
        payment_amount * CASE payment_currency WHEN 'RUB' THEN 1 ELSE factor END AS roubles
    FROM bank_categorize
    ASOF LEFT JOIN conversion_factors ON payment_currency = source AND operation_time >= utc_time
    WHERE verdict IN ('income', 'outcome') AND operation_time IS NOT NULL
), calendar AS (
    SELECT
        account_id,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM converted
    GROUP BY account_id
), months AS (
    SELECT
        account_id, month_start,
        coalesce(sum(roubles) FILTER (verdict = 'income'), 0) AS income,
        coalesce(sum(-roubles) FILTER (verdict = 'outcome'), 0) AS outcome,
        count(verdict) - count(roubles) AS unconverted_count
    FROM calendar LEFT JOIN converted USING (account_id, month_start)
    GROUP BY ALL
)
SELECT
    account_id, month_start, income, outcome, income - outcome AS saved,
    CASE WHEN income > 0 THEN saved / income END AS savings_rate,
    sum(saved) OVER (PARTITION BY account_id ORDER BY month_start) AS saved_to_date,
    unconverted_count
FROM months

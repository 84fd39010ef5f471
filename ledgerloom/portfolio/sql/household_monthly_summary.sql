-- uses: monthly_budget, net_worth_daily
WITH groceries AS (
    SELECT account_id, date_trunc('month', order_date)::DATE AS month_start, sum(total)::DECIMAL(28, 6) AS grocery_spent
    FROM receipt_lines
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), worth AS (
    SELECT
        n.account_id, date_trunc('month', n.value_date)::DATE AS month_start, n.net_worth_rub,
        n.net_worth_rub - p.net_worth_rub AS worth_change
    FROM net_worth_daily n
    LEFT JOIN net_worth_daily p ON p.account_id = n.account_id AND p.value_date = n.value_date - day(n.value_date)::INT
    WHERE n.value_date = last_day(n.value_date)
)
SELECT account_id, month_start, income, outcome, grocery_spent, net_worth_rub, worth_change
FROM monthly_budget
FULL JOIN groceries USING (account_id, month_start)
FULL JOIN worth USING (account_id, month_start)

WITH years AS (
    SELECT
        account_id, year(trade_date)::INT AS trade_year, currency,
        coalesce(sum(worth) FILTER (kind = 'BUY M'), 0) AS deposits,
        coalesce(sum(worth) FILTER (kind = 'SELL M'), 0) AS withdrawals,
        coalesce(sum(worth) FILTER (kind = 'BUY D'), 0) AS payouts,
        coalesce(sum(worth) FILTER (kind = 'SELL F'), 0) AS service_fees,
        coalesce(sum(worth) FILTER (kind = 'SELL TAX'), 0) AS taxes,
        coalesce(sum(fee), 0) AS commissions,
        count(*) AS trade_count
    FROM (
        SELECT *, operation || ' ' || trade_type AS kind, round(price::DECIMAL(20, 6) * quantity, 6) AS worth
        FROM trades
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (trade_count), payouts - service_fees - taxes - commissions AS net_income, trade_count FROM years

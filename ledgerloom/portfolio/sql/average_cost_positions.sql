-- uses: stock_deals
WITH RECURSIVE states (account_id, ticker, currency, deal_no, held, cost, realized_gain) AS (
    SELECT DISTINCT account_id, ticker, currency, 0::BIGINT, 0::DECIMAL(28, 6), 0::DOUBLE, NULL::DOUBLE FROM stock_deals
    UNION ALL
    SELECT
        account_id, ticker, currency, d.deal_no,
        if(operation = 'BUY', held + quantity, held - least(held, quantity)),
        CASE
            WHEN operation = 'BUY' THEN cost + price * quantity + fee
            WHEN quantity < held THEN cost - quantity * (cost / held)
            ELSE 0
        END,
        CASE
            WHEN operation = 'BUY' THEN NULL
            WHEN quantity < held THEN quantity * (price - cost / held) - fee
            ELSE held * price - cost - fee
        END
    FROM states s JOIN stock_deals d USING (account_id, ticker, currency)
    WHERE d.deal_no = s.deal_no + 1
)
SELECT
    id, account_id, ticker, currency, trade_date,
    held AS held_quantity, cost / nullif(held, 0) AS average_cost, realized_gain
FROM states JOIN stock_deals USING (account_id, ticker, currency, deal_no)

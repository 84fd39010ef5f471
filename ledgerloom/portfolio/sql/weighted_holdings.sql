-- uses: period_returns
SELECT
    *,
    if(currency IN ('RUB', 'USD'), current_value, NULL)
        / nullif(sum(current_value) OVER (PARTITION BY account_id, currency), 0) AS share
FROM period_returns

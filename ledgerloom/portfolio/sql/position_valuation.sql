-- uses: priced_positions
SELECT
    account_id, value_date, ticker, original_currency, currency, ticker || ' ' || currency AS ticker_full,
    quantity, spent, fees, got, divs, current_price,
    quantity * (current_price + ifnull(nkd, 0)) AS current_value,
    spent + fees AS outcome,
    ifnull(got, 0) + ifnull(divs, 0) AS income,
    current_value + income - outcome AS total,
    quantity > 0 OR operations_count > 0 AS visible
FROM priced_positions

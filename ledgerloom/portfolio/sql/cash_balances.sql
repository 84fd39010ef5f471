-- uses: cash_effects
SELECT account_id, currency, sum(effect)::DECIMAL(38, 6) AS balance FROM cash_effects GROUP BY ALL

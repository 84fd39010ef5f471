-- uses: position_valuation
SELECT * FROM position_valuation WHERE value_date = DATE '2024-12-31' AND visible

-- uses: portfolio_current
SELECT * FROM portfolio_current ORDER BY share DESC NULLS FIRST

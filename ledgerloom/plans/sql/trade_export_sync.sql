-- uses: trades_normalize
SELECT * FROM trades_normalize

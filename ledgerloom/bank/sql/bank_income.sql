-- uses: bank_categorize
SELECT * EXCLUDE (verdict) FROM bank_categorize WHERE verdict = 'income'

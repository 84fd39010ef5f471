SELECT DISTINCT * FROM bank_operations

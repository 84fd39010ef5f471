SELECT *, -payment_amount AS amount FROM bank_operations WHERE payment_amount < 0 AND status <> 'FAILED'

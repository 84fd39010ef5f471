-- uses: flagged_operations
SELECT
    flagged_operations.* EXCLUDE (is_excluded), custom_category, custom_category_group,
    CASE
        WHEN payment_amount IS NULL THEN 'no_amount'
        WHEN coalesce(status, 'FAILED') = 'FAILED' THEN 'failed'
        WHEN card = '*0002' THEN 'excluded_card'
        WHEN custom_category_group IS NULL THEN 'unlabelled'
        WHEN custom_category_group = 'Перевод между счетами' THEN 'own_transfer'
        WHEN payment_amount >= 0 THEN 'income'
        WHEN is_excluded THEN 'excluded_by_rule'
        ELSE 'outcome'
    END AS verdict
FROM flagged_operations LEFT JOIN bank_mapping USING (category, description)

-- uses: flagged_operations
SELECT * EXCLUDE (is_excluded) FROM flagged_operations WHERE NOT is_excluded

-- uses: value_lookbacks
SELECT
    *,
    if(outcome > 0, total / outcome, 0) AS total_p,
    current_value - value_1_day AS diff_1_day,
    if(value_1_day > 0, diff_1_day / value_1_day, NULL) AS diff_1_day_p,
    current_value - value_1_week AS diff_1_week,
    if(value_1_week > 0, diff_1_week / value_1_week, NULL) AS diff_1_week_p,
    current_value - value_1_month AS diff_1_month,
    if(value_1_month > 0, diff_1_month / value_1_month, NULL) AS diff_1_month_p
FROM value_lookbacks

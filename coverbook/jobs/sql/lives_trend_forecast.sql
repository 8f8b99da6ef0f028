WITH recent AS (
    SELECT *, max(month) OVER () AS base, date_diff('month', base, month) AS x FROM counts
),
fits AS (
    SELECT reg_ans, base, count(*)::INT AS months_used,
        covar_pop(ln(lives), x) / var_pop(x) AS slope, avg(x) AS mean_x, avg(ln(lives)) AS mean_y
    FROM recent WHERE x >= -11 AND lives > 0 GROUP BY ALL HAVING count(*) >= 6
)
SELECT reg_ans, strftime(base + to_months(ahead), '%Y-%m') AS data_ref, months_used,
    exp(slope) AS growth_factor, exp(mean_y + slope * (ahead - mean_x)) AS predicted_lives
FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM fits)

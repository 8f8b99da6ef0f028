WITH calendar AS (
    SELECT reg_ans, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM counts GROUP BY reg_ans
)
SELECT c.reg_ans, strftime(c.month, '%Y-%m') AS data_ref, a.month < c.month AS is_filled,
    a.lives AS lives_carried,
    a.lives + (b.lives - a.lives) * date_diff('month', a.month, c.month)
        / greatest(date_diff('month', a.month, b.month), 1) AS lives_interpolated
FROM calendar c
ASOF JOIN counts a ON a.reg_ans = c.reg_ans AND a.month <= c.month
ASOF JOIN counts b ON b.reg_ans = c.reg_ans AND b.month >= c.month

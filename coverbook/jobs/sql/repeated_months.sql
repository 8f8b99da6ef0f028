WITH pairs AS (
    SELECT strftime(c.month, '%Y-%m') AS data_ref, strftime(e.month, '%Y-%m') AS closest_month,
        count(*) AS insurers_compared, count(*) FILTER (c.lives = e.lives) AS insurers_equal
    FROM counts c JOIN counts e
        ON c.reg_ans = e.reg_ans AND date_diff('month', e.month, c.month) BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT *, insurers_equal / insurers_compared >= 0.9 AS is_copy FROM pairs
QUALIFY row_number() OVER (
    PARTITION BY data_ref ORDER BY insurers_equal / insurers_compared DESC, closest_month DESC
) = 1

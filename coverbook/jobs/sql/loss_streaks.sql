WITH strained AS (
    SELECT *, lag(quarter) OVER (PARTITION BY reg_ans ORDER BY quarter)
        IS DISTINCT FROM quarter - INTERVAL 3 MONTH AS starts
    FROM filings WHERE revenue > 0 AND claims >= 0.9 * revenue
)
SELECT reg_ans, min(data_trimestre) AS first_quarter, max(data_trimestre) AS last_quarter,
    count(*)::INT AS quarter_count,
    sum(revenue)::DECIMAL(20, 2) AS revenue, sum(claims)::DECIMAL(20, 2) AS claims
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY reg_ans ORDER BY quarter) AS run FROM strained)
GROUP BY reg_ans, run HAVING count(*) >= 2

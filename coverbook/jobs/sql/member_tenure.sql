WITH tenures AS (
    SELECT *, cume_dist() OVER (PARTITION BY reg_ans, months IS NULL ORDER BY months) AS reached
    FROM (SELECT reg_ans, if(months_covered >= 0, months_covered, NULL)::INT AS months FROM members)
    WHERE reg_ans IS NOT NULL
)
SELECT reg_ans, count(*) AS lives, count(months) AS dated_lives,
    count(*) FILTER (months < 12) AS new_lives, avg(months) AS mean_months,
    min(months) FILTER (reached >= 0.5) AS median_months,
    min(months) FILTER (reached >= 0.9) AS p90_months
FROM tenures GROUP BY reg_ans

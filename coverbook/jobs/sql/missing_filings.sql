WITH filed AS (
    SELECT DISTINCT reg_ans, quarter FROM lines
    WHERE NOT is_correction AND reg_ans IS NOT NULL AND quarter IS NOT NULL
),
due AS (
    SELECT reg_ans, horizon, unnest(generate_series(start, horizon, INTERVAL 3 MONTH)) AS quarter
    FROM (
        SELECT reg_ans, min(quarter) AS start, max(max(quarter)) OVER () AS horizon
        FROM filed GROUP BY reg_ans
    )
),
missed AS (
    SELECT *, quarter - to_months(3 * row_number() OVER by_time::INT) AS gap
    FROM due ANTI JOIN filed USING (reg_ans, quarter)
    WINDOW by_time AS (PARTITION BY reg_ans ORDER BY quarter)
)
SELECT reg_ans, min(quarter)::DATE::VARCHAR AS first_missing, count(*)::INT AS quarters_missing,
    max(quarter) < max(horizon) AS resumed, reg_ans IN (SELECT reg_ans FROM directory) AS registered
FROM missed GROUP BY reg_ans, gap

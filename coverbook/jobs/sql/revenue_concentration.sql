WITH years AS (
    SELECT left(data_trimestre, 4) AS ano, reg_ans, sum(earned)::DECIMAL(20, 2) AS revenue
    FROM usable GROUP BY ALL
)
SELECT *, row_number() OVER ranked AS place,
    revenue / sum(revenue) OVER (PARTITION BY ano) AS revenue_share,
    sum(revenue) OVER ranked / sum(revenue) OVER (PARTITION BY ano) AS cumulative_share
FROM years WHERE revenue > 0
WINDOW ranked AS (PARTITION BY ano ORDER BY revenue DESC, reg_ans)

SELECT data_trimestre, modalidade,
    (row_number() OVER (peers ORDER BY revenue DESC, reg_ans))::INT AS place,
    reg_ans, nome_fantasia, revenue, claims, revenue / sum(revenue) OVER peers AS revenue_share
FROM filings LEFT JOIN directory USING (reg_ans) WHERE revenue > 0
WINDOW peers AS (PARTITION BY data_trimestre, modalidade)
QUALIFY place <= 10

WITH moved AS (
    SELECT reg_ans, left(data_trimestre, 4) AS ano, count(*)::INT AS quarters_filed,
        sum(revenue)::DECIMAL(20, 2) AS revenue_moved, sum(claims)::DECIMAL(20, 2) AS claims_moved
    FROM filings GROUP BY ALL
),
closed AS (
    SELECT reg_ans, left(data_trimestre, 4) AS ano,
        sum(if(measure = 'revenue', closing, 0))::DECIMAL(20, 2) AS revenue_closing,
        sum(if(measure = 'claims', closing, 0))::DECIMAL(20, 2) AS claims_closing
    FROM usable WHERE measure IS NOT NULL AND month(quarter) = 10 GROUP BY ALL
)
SELECT reg_ans, ano, quarters_filed, revenue_moved, revenue_closing, claims_moved, claims_closing,
    revenue_moved = revenue_closing AND claims_moved = claims_closing AS agrees
FROM moved JOIN closed USING (reg_ans, ano)

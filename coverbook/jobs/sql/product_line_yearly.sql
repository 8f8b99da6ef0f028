SELECT ano, modalidade,
    sum(if(regexp_full_match(account, '311[179]1'), amount, 0))::DECIMAL(20, 2)
        AS medical_revenue,
    sum(if(regexp_full_match(account, '411[1-8]1'), amount, 0))::DECIMAL(20, 2)
        AS medical_expense,
    sum(if(account = '41191', amount, 0))::DECIMAL(20, 2) AS omitted_expense,
    sum(if(regexp_full_match(account, '311[179]2'), amount, 0))::DECIMAL(20, 2)
        AS dental_revenue,
    sum(if(regexp_full_match(account, '411[1-9]2'), amount, 0))::DECIMAL(20, 2)
        AS dental_expense
FROM year_end_balances LEFT JOIN directory USING (reg_ans)
WHERE regexp_full_match(account, '(311[179]|411[1-9])[12]')
GROUP BY ALL

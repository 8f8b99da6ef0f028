SELECT f.reg_ans, f.data_trimestre, if(f.revenue > 0, 100 * f.claims / f.revenue, 0) AS loss_ratio,
    count(*)::INT AS quarters_12m,
    sum(p.revenue)::DECIMAL(20, 2) AS revenue_12m, sum(p.claims)::DECIMAL(20, 2) AS claims_12m,
    if(revenue_12m > 0, 100 * claims_12m / revenue_12m, 0) AS loss_ratio_12m
FROM filings f JOIN filings p
    ON p.reg_ans = f.reg_ans AND p.quarter BETWEEN f.quarter - INTERVAL 9 MONTH AND f.quarter
GROUP BY 1, 2, 3

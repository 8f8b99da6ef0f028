SELECT f.reg_ans, data_trimestre, count(lives)::INT AS months_counted,
    3 * avg(lives) AS member_months,
    if(member_months > 0, revenue / member_months, NULL) AS revenue_pmpm,
    if(member_months > 0, claims / member_months, NULL) AS claims_pmpm
FROM filings f
LEFT JOIN counts c ON c.reg_ans = f.reg_ans AND date_trunc('quarter', c.month) = f.quarter
GROUP BY f.reg_ans, data_trimestre, revenue, claims

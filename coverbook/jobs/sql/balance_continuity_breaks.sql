WITH balances AS (
    SELECT reg_ans, cd_conta_contabil, data_trimestre, quarter,
        sum(opening)::DECIMAL(20, 2) AS opening, sum(closing)::DECIMAL(20, 2) AS closing
    FROM usable WHERE cd_conta_contabil IS NOT NULL GROUP BY ALL
)
SELECT b.reg_ans, b.cd_conta_contabil, b.data_trimestre, b.opening,
    if(month(b.quarter) = 1 AND b.cd_conta_contabil[1] IN ('3', '4'), 0, p.closing) AS expected,
    (b.opening - expected)::DECIMAL(20, 2) AS difference
FROM balances b
LEFT JOIN balances p ON p.reg_ans = b.reg_ans AND p.cd_conta_contabil = b.cd_conta_contabil
    AND p.quarter = b.quarter - INTERVAL 3 MONTH
WHERE b.opening <> expected

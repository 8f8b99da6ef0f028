WITH accounts AS (
    SELECT reg_ans, data_trimestre, cd_conta_contabil, sum(closing)::DECIMAL(20, 2) AS closing
    FROM usable GROUP BY ALL
),
families AS (
    SELECT reg_ans, data_trimestre, left(cd_conta_contabil, -1) AS cd_conta_contabil,
        count(*)::INT AS children, sum(closing)::DECIMAL(20, 2) AS children_closing
    FROM accounts WHERE length(accounts.cd_conta_contabil) > 1 GROUP BY 1, 2, 3
)
SELECT reg_ans, data_trimestre, cd_conta_contabil, children, closing, children_closing,
    (coalesce(closing, 0) - children_closing)::DECIMAL(20, 2) AS difference
FROM families LEFT JOIN accounts USING (reg_ans, data_trimestre, cd_conta_contabil)
WHERE closing IS DISTINCT FROM children_closing

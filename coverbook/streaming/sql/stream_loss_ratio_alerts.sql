WITH winners AS (
    SELECT * FROM usable_with_corrections WHERE measure IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY quarter, reg_ans, cd_conta_contabil
        ORDER BY received_at DESC, is_correction DESC, row_id DESC
    ) = 1
)
SELECT reg_ans, data_trimestre,
    sum(earned)::DECIMAL(20, 2) AS revenue, sum(paid)::DECIMAL(20, 2) AS claims,
    100 * claims / revenue AS loss_ratio, bool_or(is_correction) AS corrected
FROM winners GROUP BY 1, 2 HAVING revenue > 0 AND claims > revenue

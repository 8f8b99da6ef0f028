SELECT data_trimestre, reg_ans, cd_conta_contabil, saldo_trimestre, row_id, is_correction,
    count(*) OVER balance AS versions
FROM usable_with_corrections WHERE cd_conta_contabil IS NOT NULL
WINDOW balance AS (PARTITION BY data_trimestre, reg_ans, cd_conta_contabil)
QUALIFY row_number() OVER (balance ORDER BY received_at DESC, is_correction DESC, row_id DESC) = 1

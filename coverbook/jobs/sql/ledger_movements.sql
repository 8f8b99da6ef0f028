SELECT row_id, data_trimestre, reg_ans, cd_conta_contabil, saldo_trimestre FROM movements

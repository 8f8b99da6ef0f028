SELECT movements.reg_ans, data_trimestre, cd_conta_contabil, saldo_trimestre,
    if(modalidade IS NULL, 'INATIVA', 'ATIVA') AS status_auditoria
FROM movements
LEFT JOIN registry
    ON movements.reg_ans = registry.reg_ans AND modalidade <> 'Administradora de Benefícios'
WHERE measure IS NOT NULL

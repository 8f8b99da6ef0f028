SELECT data_trimestre, reg_ans,
    sum(earned)::DECIMAL(20, 2) AS contraprestacoes_efetivas,
    sum(paid)::DECIMAL(20, 2) AS eventos_indenizaveis
FROM movements GROUP BY ALL HAVING sum(earned) <> 0 OR sum(paid) <> 0

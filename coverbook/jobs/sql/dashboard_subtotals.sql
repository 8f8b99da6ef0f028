SELECT data_trimestre, level_name,
    if(level_name LIKE '%visao%', visao, NULL) AS visao,
    if(level_name LIKE '%modalidade%', modalidade, NULL) AS modalidade,
    if(level_name LIKE '%porte%', porte, NULL) AS porte,
    count(DISTINCT reg_ans) AS insurers,
    sum(earned)::DECIMAL(20, 2) AS contraprestacoes_efetivas,
    sum(paid)::DECIMAL(20, 2) AS eventos_indenizaveis,
    if(sum(earned) > 0, 100 * sum(paid) / sum(earned), 0) AS loss_ratio
FROM (
    SELECT *, unnest([
        'total', 'porte', 'visao', 'visao_porte', 'visao_modalidade', 'visao_modalidade_porte'
    ]) AS level_name
    FROM dashboard_rows
)
GROUP BY 1, 2, 3, 4, 5

SELECT data_ref, visao, modalidade, porte, beneficiarios_ativos, observacao
FROM (SELECT * FROM history_rows UNION ALL BY NAME SELECT 3 AS priority, * FROM month_snapshot)
QUALIFY row_number() OVER (
    PARTITION BY data_ref, visao, modalidade, porte ORDER BY priority DESC, row_id DESC
) = 1

WITH labelled AS (
    SELECT coalesce(visao, 'Outros') AS visao,
        CASE upper(tp_contratacao) WHEN 'EMPRESARIAL' THEN 'Empresarial'
            WHEN 'INDIVIDUAL' THEN 'Individual' WHEN 'ADESÃO' THEN 'Adesão' ELSE 'Sem Informação'
        END AS contract_type
    FROM members LEFT JOIN directory USING (reg_ans) LEFT JOIN segments USING (modalidade)
)
SELECT *, count(*) AS lives, 100 * count(*) / sum(count(*)) OVER (PARTITION BY visao) AS share_pct
FROM labelled GROUP BY visao, contract_type

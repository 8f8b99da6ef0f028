SELECT left(data_trimestre, 4) AS ano, coalesce(visao, 'Outros') AS visao,
    sum(earned)::DECIMAL(20, 2) AS revenue, sum(paid)::DECIMAL(20, 2) AS claims,
    sum(if(cd_conta_contabil IN ('43', '46'), saldo_trimestre, 0))::DECIMAL(20, 2)
        AS operating_costs,
    if(revenue > 0, 100 * (claims + operating_costs) / revenue, 0) AS combinado
FROM usable LEFT JOIN directory USING (reg_ans) LEFT JOIN segments USING (modalidade)
GROUP BY 1, 2

SELECT sg_uf, modalidade, count(*) AS lives, count(DISTINCT reg_ans) AS insurers,
    count(*) / sum(count(*)) OVER (PARTITION BY sg_uf) AS state_share
FROM members LEFT JOIN directory USING (reg_ans) GROUP BY sg_uf, modalidade

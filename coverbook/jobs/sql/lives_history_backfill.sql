WITH known AS (
    SELECT *,
        (SELECT modalidade FROM snapshots s
            WHERE s.reg_ans = c.reg_ans AND modalidade IS NOT NULL
                AND snapshot_date <= last_day(c.month)
            ORDER BY snapshot_date DESC, modalidade LIMIT 1) AS modalidade
    FROM counts c
)
SELECT strftime(month, '%Y-%m') AS data_ref, visao, modalidade, porte,
    sum(lives)::BIGINT AS beneficiarios_ativos
FROM known JOIN segments USING (modalidade) GROUP BY ALL

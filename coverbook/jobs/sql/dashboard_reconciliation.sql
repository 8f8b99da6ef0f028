WITH matched AS (
    SELECT *,
        EXISTS (FROM registry r WHERE r.reg_ans = m.reg_ans) AS is_registered,
        (SELECT count(*) FROM registry r JOIN segments USING (modalidade)
            WHERE r.reg_ans = m.reg_ans) AS n
    FROM movements m WHERE measure IS NOT NULL
)
SELECT data_trimestre, measure,
    sum(saldo_trimestre)::DECIMAL(20, 2) AS ledger_total,
    sum(if(is_registered, 0, saldo_trimestre))::DECIMAL(20, 2) AS unregistered,
    sum(if(is_registered AND n = 0, saldo_trimestre, 0))::DECIMAL(20, 2) AS other_modality,
    sum(saldo_trimestre * greatest(n - 1, 0))::DECIMAL(20, 2) AS counted_again,
    (ledger_total - unregistered - other_modality + counted_again)::DECIMAL(20, 2)
        AS dashboard_total
FROM matched GROUP BY 1, 2

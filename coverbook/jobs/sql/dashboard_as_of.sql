WITH known AS (
    SELECT *,
        (SELECT modalidade FROM snapshots s
            WHERE s.reg_ans = f.reg_ans AND modalidade IS NOT NULL
                AND snapshot_date < f.quarter + INTERVAL 3 MONTH
            ORDER BY snapshot_date DESC, modalidade LIMIT 1) AS modalidade,
        (SELECT total_vidas FROM recounts c
            WHERE c.reg_ans = f.reg_ans AND ref_month < f.quarter + INTERVAL 3 MONTH
            ORDER BY ref_month DESC, row_id DESC LIMIT 1) AS lives
    FROM filings f
)
SELECT data_trimestre, modalidade, coalesce(porte, 'Sem Informação') AS porte, count(*) AS filings,
    sum(revenue)::DECIMAL(20, 2) AS revenue, sum(claims)::DECIMAL(20, 2) AS claims
FROM known LEFT JOIN bands ON lives BETWEEN least_lives AND most_lives
GROUP BY 1, 2, 3

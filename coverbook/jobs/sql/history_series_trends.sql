WITH series AS (
    SELECT data_ref, h.visao, coalesce(s.modalidade, h.modalidade) AS modalidade, porte,
        try_cast(data_ref || '-01' AS DATE) AS month,
        arg_max(coalesce(beneficiarios_ativos, 0), row_id) AS lives
    FROM history_accumulated h LEFT JOIN segments s ON lower(h.modalidade) = lower(s.modalidade)
    WHERE regexp_full_match(data_ref, '\d{4}-(0[1-9]|1[0-2])')
        AND h.visao || h.modalidade || porte IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
)
SELECT s.data_ref, s.visao, s.modalidade, s.porte, s.lives AS beneficiarios_ativos,
    s.lives - m.lives AS month_change, s.lives - y.lives AS year_change,
    coalesce(4 * abs(s.lives - m.lives) > m.lives, false) AS is_jump
FROM series s
LEFT JOIN series m ON m.month = s.month - INTERVAL 1 MONTH
    AND (m.visao, m.modalidade, m.porte) = (s.visao, s.modalidade, s.porte)
LEFT JOIN series y ON y.month = s.month - INTERVAL 1 YEAR
    AND (y.visao, y.modalidade, y.porte) = (s.visao, s.modalidade, s.porte)

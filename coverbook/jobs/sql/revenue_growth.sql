WITH labelled AS (SELECT * FROM filings LEFT JOIN directory USING (reg_ans)),
totals AS (
    SELECT f.data_trimestre, f.quarter, f.modalidade, sum(f.revenue)::DECIMAL(20, 2) AS revenue,
        count(p.revenue) AS continuing,
        if(sum(p.revenue) > 0, 100 * sum(f.revenue - p.revenue) / sum(p.revenue), NULL)
            AS like_for_like
    FROM labelled f
    LEFT JOIN filings p ON p.reg_ans = f.reg_ans AND p.quarter = f.quarter - INTERVAL 1 YEAR
    GROUP BY 1, 2, 3
)
SELECT t.data_trimestre, t.modalidade, t.revenue, p.revenue AS revenue_before,
    if(p.revenue > 0, 100 * (t.revenue - p.revenue) / p.revenue, NULL) AS growth,
    t.continuing, t.like_for_like
FROM totals t LEFT JOIN totals p
    ON p.modalidade IS NOT DISTINCT FROM t.modalidade AND p.quarter = t.quarter - INTERVAL 1 YEAR

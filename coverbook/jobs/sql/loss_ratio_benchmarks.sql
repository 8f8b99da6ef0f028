SELECT data_trimestre, modalidade, count(*) AS filings,
    100 * sum(claims) / sum(revenue) AS pooled_ratio,
    quantile_cont(100 * claims / revenue, 0.25) AS p25,
    quantile_cont(100 * claims / revenue, 0.5) AS p50,
    quantile_cont(100 * claims / revenue, 0.75) AS p75
FROM filings LEFT JOIN directory USING (reg_ans) WHERE revenue > 0 GROUP BY ALL

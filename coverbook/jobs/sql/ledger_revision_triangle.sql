WITH aged AS (
    SELECT *, unnest([30, 60, 90, 180, 365]) AS age_days FROM usable_with_corrections
),
winners AS (
    SELECT * FROM aged
    WHERE measure IS NOT NULL AND received_at < quarter + INTERVAL 3 MONTH + to_days(age_days)
    QUALIFY row_number() OVER (
        PARTITION BY quarter, age_days, reg_ans, cd_conta_contabil
        ORDER BY received_at DESC, is_correction DESC, row_id DESC
    ) = 1
)
SELECT data_trimestre, age_days, count(DISTINCT reg_ans) AS insurers,
    coalesce(sum(earned), 0)::DECIMAL(20, 2) AS revenue,
    coalesce(sum(paid), 0)::DECIMAL(20, 2) AS claims
FROM (SELECT DISTINCT data_trimestre, age_days FROM aged)
LEFT JOIN winners USING (data_trimestre, age_days)
GROUP BY ALL

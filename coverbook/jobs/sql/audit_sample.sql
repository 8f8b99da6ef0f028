WITH laid_out AS (
    SELECT *, (abs(saldo_trimestre) * 100)::HUGEINT AS cents,
        sum(cents) OVER (PARTITION BY quarter ORDER BY row_id) AS reached,
        sum(cents) OVER (PARTITION BY quarter) AS total
    FROM (SELECT DISTINCT * FROM usable WHERE measure IS NOT NULL)
)
SELECT row_id, data_trimestre, reg_ans, cd_conta_contabil, saldo_trimestre, count(*)::INT AS hits
FROM (SELECT *, unnest(range(1, 101)) AS k FROM laid_out)
WHERE (2 * k - 1) * total > 200 * (reached - cents) AND (2 * k - 1) * total <= 200 * reached
GROUP BY ALL

WITH earlier AS (SELECT * REPLACE ((month + INTERVAL 1 YEAR)::DATE AS month) FROM counts)
SELECT strftime(month, '%Y-%m') AS data_ref,
    coalesce(earlier.porte, 'Sem Informação') AS porte_before,
    coalesce(counts.porte, 'Sem Informação') AS porte_after,
    count(*) AS insurers,
    coalesce(sum(earlier.lives), 0)::BIGINT AS lives_before,
    coalesce(sum(counts.lives), 0)::BIGINT AS lives_after
FROM counts FULL JOIN earlier USING (reg_ans, month)
WHERE month IN (SELECT month FROM counts INTERSECT SELECT month FROM earlier)
GROUP BY 1, 2, 3

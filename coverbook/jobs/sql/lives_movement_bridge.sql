WITH earlier AS (
    SELECT reg_ans, (month + INTERVAL 1 MONTH)::DATE AS month, lives AS had FROM counts
)
SELECT strftime(month, '%Y-%m') AS data_ref,
    coalesce(sum(had), 0)::BIGINT AS opening_lives,
    sum(if(had IS NULL, lives, 0))::BIGINT AS appeared,
    sum(if(lives IS NULL, had, 0))::BIGINT AS vanished,
    sum(greatest(lives - had, 0))::BIGINT AS gained,
    sum(greatest(had - lives, 0))::BIGINT AS lost,
    sum(lives)::BIGINT AS closing_lives
FROM counts FULL JOIN earlier USING (reg_ans, month)
GROUP BY 1 HAVING count(lives) > 0

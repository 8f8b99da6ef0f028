WITH years AS (
    SELECT reg_ans, ano,
        sum(if(account[1] = '3', amount, 0))::DECIMAL(20, 2) AS receita,
        abs(sum(if(account[1] = '4', amount, 0)))::DECIMAL(20, 2) AS despesa
    FROM year_end_balances
    WHERE reg_ans IS NOT NULL AND regexp_full_match(account, '311[179]1|411[1-8]1')
    GROUP BY ALL
),
-- The ratio in whole tenths of a percent, and twice the remainder, to decide ties exactly.
divided AS (
    SELECT *, nullif(greatest(receita * 100, 0), 0)::HUGEINT AS cents,
        (despesa * 100)::HUGEINT * 1000 // cents AS tenths,
        (despesa * 100)::HUGEINT * 1000 % cents * 2 AS rest
    FROM years
)
SELECT reg_ans, count(*)::INT AS year_count,
    list({
        ano: ano, receita: receita, despesa_assistencial: despesa,
        sinistralidade: coalesce(
            (tenths + (rest + tenths % 2 > cents)::INT)::DECIMAL(24, 0) * 0.1, 0
        )::DECIMAL(24, 1)
    } ORDER BY ano) AS evolucao
FROM divided GROUP BY reg_ans

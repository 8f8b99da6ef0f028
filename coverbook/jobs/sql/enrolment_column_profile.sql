WITH frequencies AS (
    SELECT source_file, column_name, value, count(*) AS n
    FROM member_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        registro_operadora, cd_plano, tp_contratacao, tp_sexo,
        dt_nascimento, dt_contratacao, cd_municipio, sg_uf
    ))
    GROUP BY ALL
)
SELECT source_file, column_name, sum(n)::BIGINT AS row_count,
    sum(if(value IS NULL, n, 0))::BIGINT AS null_count, count(value) AS distinct_values,
    min(value) AS min_value, max(value) AS max_value,
    first(value ORDER BY value IS NULL, n DESC, value) AS top_value,
    max(if(value IS NULL, 0, n)) AS top_count
FROM frequencies GROUP BY ALL

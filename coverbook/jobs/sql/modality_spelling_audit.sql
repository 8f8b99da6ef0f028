WITH labels(known_label) AS (
    SELECT modalidade FROM segments UNION ALL SELECT 'Administradora de Benefícios'
),
spellings AS (
    SELECT modalidade, count(reg_ans) AS insurers, coalesce(sum(total_vidas), 0)::BIGINT AS lives
    FROM (SELECT DISTINCT modalidade, reg_ans FROM registry) LEFT JOIN sizes USING (reg_ans)
    GROUP BY modalidade
)
SELECT modalidade, known_label,
    CASE WHEN known_label IS NULL THEN 'unknown' WHEN known_label = modalidade THEN 'exact'
        ELSE 'misspelt'
    END AS verdict,
    insurers, lives
FROM spellings LEFT JOIN labels ON lower(strip_accents(known_label)) = lower(strip_accents(
    regexp_replace(modalidade, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')
))

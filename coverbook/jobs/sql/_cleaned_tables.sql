-- The cleaned tables that the statements in the sql folders share (DuckDB).
-- The recurring pattern matches Unicode white space at either end of a text.
WITH
segments(modalidade, visao) AS (
    VALUES
        ('Autogestão', 'Médico-Hospitalar'),
        ('Cooperativa Médica', 'Médico-Hospitalar'),
        ('Filantropia', 'Médico-Hospitalar'),
        ('Medicina de Grupo', 'Médico-Hospitalar'),
        ('Seguradora Especializada em Saúde', 'Médico-Hospitalar'),
        ('Cooperativa Odontológica', 'Exclusivamente Odontológico'),
        ('Odontologia de Grupo', 'Exclusivamente Odontológico')
),
bands(porte, least_lives, most_lives) AS (
    VALUES ('Pequeno', -1e30, 19999), ('Médio', 20000, 99999), ('Grande', 100000, 1e30)
),
registry AS (
    SELECT *, nullif(regexp_replace(registro_operadora,
            '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'), '') AS reg_ans
    FROM registry_raw
),
directory AS (
    SELECT reg_ans, min(modalidade) AS modalidade, min(nome_fantasia) AS nome_fantasia
    FROM registry WHERE reg_ans IS NOT NULL GROUP BY reg_ans
),
snapshots AS (
    SELECT *, nullif(regexp_replace(registro_operadora,
            '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'), '') AS reg_ans
    FROM registry_snapshots
),
member_text AS (
    SELECT source_file, received_at,
        nullif(regexp_replace(COLUMNS(* EXCLUDE (source_file, received_at)),
            '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'), '')
    FROM enrolment_raw
),
members AS (
    SELECT registro_operadora AS reg_ans, * REPLACE (upper(sg_uf) AS sg_uf),
        CASE WHEN regexp_full_match(dt_nascimento, '\d{4}-(0[1-9]|1[0-2])')
            THEN date_diff('month', try_cast(dt_nascimento || '-01' AS DATE), DATE '2026-03-01')
        END AS months_alive,
        CASE WHEN regexp_full_match(dt_contratacao, '\d{4}-(0[1-9]|1[0-2])')
            THEN date_diff('month', try_cast(dt_contratacao || '-01' AS DATE), DATE '2026-03-01')
        END AS months_covered
    FROM member_text
),
sizes AS (
    SELECT reg_ans, total_vidas, porte
    FROM (SELECT reg_ans, count(*) AS total_vidas FROM members GROUP BY reg_ans)
    JOIN bands ON total_vidas BETWEEN least_lives AND most_lives
),
town_shares AS (
    SELECT cd_municipio, reg_ans, count(*) AS lives,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY cd_municipio) AS share,
        row_number() OVER (PARTITION BY cd_municipio ORDER BY count(*) DESC, reg_ans) AS place
    FROM members WHERE reg_ans IS NOT NULL AND cd_municipio IS NOT NULL
    GROUP BY cd_municipio, reg_ans
),
recounts AS (
    SELECT row_id, ref_month, total_vidas, date_trunc('month', ref_month)::DATE AS month,
        nullif(regexp_replace(reg_ans,
            '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'), '') AS reg_ans
    FROM monthly_lives
),
counts AS (
    SELECT reg_ans, month, total_vidas AS lives, porte
    FROM recounts JOIN bands ON total_vidas BETWEEN least_lives AND most_lives
    WHERE reg_ans IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reg_ans, month ORDER BY row_id DESC) = 1
),
line_text AS (
    SELECT row_id, is_correction, source_file, received_at, data_trimestre, reg_ans AS typed_key,
        nullif(regexp_replace(COLUMNS('^(reg_ans|cd_conta|vl_saldo)'),
            '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'), '')
    FROM (
        SELECT *, false AS is_correction FROM ledger_raw
        UNION ALL SELECT *, true FROM ledger_corrections
    )
),
-- Every row of the ledger and of its corrections, readable or not.
lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(data_trimestre, '\d{4}-(01|04|07|10)-01')
            THEN try_cast(data_trimestre AS DATE)
        END AS quarter,
        CASE WHEN vl_saldo_inicial IS NULL THEN 0
            WHEN regexp_full_match(vl_saldo_inicial, '[+-]?\d{1,15}([.,]\d+)?')
            THEN try_cast(replace(vl_saldo_inicial, ',', '.') AS DECIMAL(20, 2))
        END AS opening,
        CASE WHEN vl_saldo_final IS NULL THEN 0
            WHEN regexp_full_match(vl_saldo_final, '[+-]?\d{1,15}([.,]\d+)?')
            THEN try_cast(replace(vl_saldo_final, ',', '.') AS DECIMAL(20, 2))
        END AS closing,
        (closing - opening)::DECIMAL(20, 2) AS saldo_trimestre,
        CASE WHEN cd_conta_contabil IN ('311', '312', '313', '32') THEN 'revenue'
            WHEN cd_conta_contabil IN ('411', '412') THEN 'claims'
        END AS measure,
        if(measure = 'revenue', saldo_trimestre, 0) AS earned,
        if(measure = 'claims', saldo_trimestre, 0) AS paid
    FROM line_text
),
movements AS (SELECT * FROM lines WHERE NOT is_correction AND saldo_trimestre IS NOT NULL),
usable AS (SELECT * FROM movements WHERE reg_ans IS NOT NULL AND quarter IS NOT NULL),
usable_with_corrections AS (
    SELECT DISTINCT * FROM lines
    WHERE saldo_trimestre IS NOT NULL AND reg_ans IS NOT NULL AND quarter IS NOT NULL
),
filings AS (
    SELECT reg_ans, data_trimestre, quarter,
        sum(earned)::DECIMAL(20, 2) AS revenue, sum(paid)::DECIMAL(20, 2) AS claims
    FROM usable WHERE measure IS NOT NULL GROUP BY ALL
),
year_end_balances AS (
    SELECT left(data_trimestre, 4) AS ano, reg_ans, cd_conta_contabil AS account,
        coalesce(closing, 0) AS amount
    FROM lines WHERE NOT is_correction AND month(quarter) = 10
),
dashboard_rows AS (
    SELECT data_trimestre, reg_ans, visao, modalidade, earned, paid,
        coalesce(porte, 'Sem Informação') AS porte
    FROM movements
    JOIN registry USING (reg_ans)
    JOIN segments USING (modalidade)
    LEFT JOIN sizes USING (reg_ans)
    WHERE measure IS NOT NULL
),
dashboard AS (
    SELECT data_trimestre, visao, modalidade, porte,
        sum(earned)::DECIMAL(20, 2) AS contraprestacoes_efetivas,
        sum(paid)::DECIMAL(20, 2) AS eventos_indenizaveis
    FROM dashboard_rows GROUP BY ALL
),
month_snapshot AS (
    SELECT '2026-03' AS data_ref, visao, modalidade, porte,
        sum(total_vidas)::BIGINT AS beneficiarios_ativos
    FROM sizes JOIN registry USING (reg_ans) JOIN segments USING (modalidade)
    GROUP BY visao, modalidade, porte
),
history_text AS (
    SELECT * EXCLUDE (data_ref, beneficiarios_ativos),
        regexp_replace(regexp_replace(COLUMNS('^(data_ref|beneficiarios_ativos)$'),
            '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'), '\.0$', '')
    FROM (
        SELECT 2 AS priority, * FROM history_base
        UNION ALL BY NAME
        SELECT 1 AS priority, * RENAME (beneficiarios_ativos AS beneficiarios_ativos_2)
        FROM history_accumulated
    )
),
history_dates AS (
    SELECT *, left(data_ref, 10) AS head,
        CASE WHEN regexp_full_match(data_ref, '\d{4,}') AND try_cast(data_ref AS INT) <= 132320
            THEN DATE '1899-12-30' + try_cast(data_ref AS INT)
            WHEN regexp_full_match(head, '\d{4}([-/]\d\d?){1,2}')
            THEN try_strptime(head, ['%Y-%m-%d', '%Y-%m', '%Y/%m/%d'])
            WHEN regexp_full_match(head, '(\d\d?/){1,2}\d{4}')
            THEN try_strptime(head, ['%m/%d/%Y', '%d/%m/%Y', '%m/%Y'])
        END AS day
    FROM history_text
),
-- The accumulated history (priority 1) and the hand-kept sheet (priority 2), cleaned.
history_rows AS (
    SELECT priority, row_id,
        coalesce(strftime(day, '%Y-%m'), if(data_ref[5] = '-', data_ref[:7], data_ref)) AS data_ref,
        CASE WHEN visao IN ('ASSISTÊNCIA MÉDICA', 'ASSISTENCIA MEDICA') THEN 'Médico-Hospitalar'
            WHEN visao IN ('EXCLUSIVAMENTE ODONTOLÓGICA', 'EXCLUSIVAMENTE ODONTOLOGICA')
            THEN 'Exclusivamente Odontológico'
            ELSE visao
        END AS visao,
        modalidade, porte,
        coalesce(
            CASE WHEN beneficiarios_ativos IS NULL
                THEN try_cast(trunc(beneficiarios_ativos_2) AS BIGINT)
                ELSE try_cast(regexp_replace(beneficiarios_ativos, '\D', '', 'g') AS BIGINT)
            END, 0) AS beneficiarios_ativos,
        observacao
    FROM history_dates
)

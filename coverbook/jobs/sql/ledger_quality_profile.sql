SELECT source_file, count(*) AS row_count, count(DISTINCT reg_ans) AS insurers,
    count(*) FILTER (reg_ans IS NULL) AS no_insurer,
    count(*) FILTER (reg_ans <> typed_key) AS padded_keys,
    count(*) FILTER (cd_conta_contabil IS NULL) AS no_account,
    count(*) FILTER (quarter IS NULL) AS bad_quarter,
    count(*) FILTER (saldo_trimestre IS NULL) AS bad_amount,
    count(*) - count(DISTINCT row_id) AS redelivered,
    count(DISTINCT row_id) - count(DISTINCT [data_trimestre, reg_ans, cd_conta_contabil])
        AS repeated_keys
FROM lines WHERE NOT is_correction GROUP BY source_file

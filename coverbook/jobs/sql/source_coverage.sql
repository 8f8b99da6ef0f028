SELECT reg_ans, count(in_registry) AS registry_rows, count(DISTINCT modalidade) AS modalities,
    count(is_life) AS lives, count(row_id) AS ledger_rows, max(quarter)::VARCHAR AS last_quarter,
    registry_rows = 1 AND lives > 0 AND ledger_rows > 0 AS is_complete
FROM (
    SELECT reg_ans, modalidade, true AS in_registry FROM registry
    UNION ALL BY NAME SELECT reg_ans, true AS is_life FROM members
    UNION ALL BY NAME SELECT reg_ans, row_id, quarter FROM lines WHERE NOT is_correction
)
WHERE reg_ans IS NOT NULL GROUP BY reg_ans

WITH entries AS (
    SELECT reg_ans, snapshot_date, min(modalidade) AS modalidade, min(nome_fantasia) AS name
    FROM snapshots WHERE reg_ans IS NOT NULL GROUP BY ALL
)
SELECT e.reg_ans, e.snapshot_date,
    CASE WHEN p.reg_ans IS NULL THEN 'new'
        WHEN e.name IS NOT DISTINCT FROM p.name THEN 'modality'
        WHEN e.modalidade IS NOT DISTINCT FROM p.modalidade THEN 'name'
        ELSE 'both'
    END AS change_kind,
    e.modalidade, e.name AS nome_fantasia,
    p.modalidade AS old_modalidade, p.name AS old_nome_fantasia
FROM entries e
ASOF LEFT JOIN entries p ON p.reg_ans = e.reg_ans AND p.snapshot_date < e.snapshot_date
WHERE p.reg_ans IS NULL OR e.name IS DISTINCT FROM p.name
    OR e.modalidade IS DISTINCT FROM p.modalidade

WITH downloads AS (
    SELECT snapshot_date, row_number() OVER by_date AS n, lead(snapshot_date) OVER by_date AS until
    FROM (SELECT DISTINCT snapshot_date FROM snapshots)
    WINDOW by_date AS (ORDER BY snapshot_date)
),
entries AS (
    SELECT *, n - row_number() OVER (PARTITION BY reg_ans, modalidade ORDER BY n) AS run
    FROM (SELECT reg_ans, snapshot_date, min(modalidade) AS modalidade FROM snapshots GROUP BY ALL)
    JOIN downloads USING (snapshot_date)
    WHERE reg_ans IS NOT NULL AND modalidade IS NOT NULL
)
SELECT reg_ans, (row_number() OVER (PARTITION BY reg_ans ORDER BY min(n)))::INT AS version_no,
    modalidade, min(snapshot_date) AS valid_from, last(until ORDER BY n) AS valid_to
FROM entries GROUP BY reg_ans, modalidade, run

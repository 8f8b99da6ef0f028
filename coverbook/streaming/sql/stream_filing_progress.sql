SELECT received_at::DATE AS received_day, data_trimestre,
    count(DISTINCT row_id) AS line_count, count(DISTINCT reg_ans) AS insurers,
    bool_and(received_at >= quarter + INTERVAL 3 MONTH + INTERVAL 60 DAY) AS is_overdue
FROM lines WHERE NOT is_correction AND reg_ans IS NOT NULL AND quarter IS NOT NULL
GROUP BY 1, 2

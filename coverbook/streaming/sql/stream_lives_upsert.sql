SELECT strftime(month, '%Y-%m') AS data_ref, reg_ans, total_vidas, porte,
    count(*) OVER (PARTITION BY month, reg_ans) - 1 AS recounts
FROM recounts JOIN bands ON total_vidas BETWEEN least_lives AND most_lives
QUALIFY row_id = max(row_id) OVER (PARTITION BY month, reg_ans)

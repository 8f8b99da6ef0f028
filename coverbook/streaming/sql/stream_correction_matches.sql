SELECT c.row_id AS correction_id, o.row_id AS original_id, data_trimestre, reg_ans,
    cd_conta_contabil, (c.closing - o.closing)::DECIMAL(20, 2) AS closing_change,
    ((epoch_us(c.received_at) - epoch_us(o.received_at)) // 86400000000)::INT AS days_later
FROM usable_with_corrections c
JOIN usable_with_corrections o USING (data_trimestre, reg_ans, cd_conta_contabil)
WHERE c.is_correction AND NOT o.is_correction
    AND c.received_at BETWEEN o.received_at AND o.received_at + INTERVAL 120 DAY

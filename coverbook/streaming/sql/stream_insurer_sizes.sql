SELECT sizes.*, count(DISTINCT source_file) AS source_file_count,
    max(received_at)::DATE AS last_received
FROM sizes JOIN members ON members.reg_ans IS NOT DISTINCT FROM sizes.reg_ans
GROUP BY ALL

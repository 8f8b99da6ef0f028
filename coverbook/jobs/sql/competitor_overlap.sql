SELECT a.reg_ans AS reg_ans_a, b.reg_ans AS reg_ans_b, count(*) AS shared_towns,
    sum(least(a.lives, b.lives))::BIGINT AS overlap_lives,
    max(2 * a.share * b.share) AS max_hhi_gain
FROM town_shares a JOIN town_shares b USING (cd_municipio)
WHERE a.place <= 10 AND b.place <= 10 AND a.reg_ans < b.reg_ans
GROUP BY ALL

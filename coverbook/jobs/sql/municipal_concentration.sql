SELECT cd_municipio, sum(lives)::BIGINT AS lives, count(*) AS insurers, sum(share * share) AS hhi,
    sum(share) FILTER (place <= 4) AS top4_share,
    arg_min(reg_ans, place) AS leader, max(lives) AS leader_lives
FROM town_shares GROUP BY cd_municipio

WITH shares AS (
    SELECT reg_ans, sg_uf, count(*) / sum(count(*)) OVER (PARTITION BY reg_ans) AS share
    FROM members GROUP BY reg_ans, sg_uf
)
SELECT data_trimestre, sg_uf, count(*) AS filings,
    sum(revenue * coalesce(share, 1)) AS revenue, sum(claims * coalesce(share, 1)) AS claims
FROM filings LEFT JOIN shares USING (reg_ans) GROUP BY 1, 2

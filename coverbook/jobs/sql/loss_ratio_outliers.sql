WITH rated AS (
    SELECT reg_ans, data_trimestre, 100 * claims / revenue AS loss_ratio
    FROM filings WHERE revenue > 0
),
levels AS (
    SELECT reg_ans, median(loss_ratio) AS usual_ratio, mad(loss_ratio) AS spread
    FROM rated GROUP BY reg_ans HAVING count(*) >= 6
)
SELECT * FROM rated JOIN levels USING (reg_ans)
WHERE abs(loss_ratio - usual_ratio) > greatest(5 * spread, 10)

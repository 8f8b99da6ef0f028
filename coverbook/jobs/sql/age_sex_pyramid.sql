WITH age_bands AS (
    SELECT age_band, age_band[:2]::INT AS youngest,
        coalesce(try_cast(age_band[4:] AS INT), 110) AS oldest
    FROM unnest([
        '00-18', '19-23', '24-28', '29-33', '34-38', '39-43', '44-48', '49-53', '54-58', '59+'
    ]) AS listed(age_band)
),
banded AS (
    SELECT reg_ans, coalesce(age_band, 'unknown') AS age_band, upper(tp_sexo) AS sex
    FROM members LEFT JOIN age_bands ON months_alive BETWEEN youngest * 12 AND oldest * 12 + 11
)
SELECT reg_ans, age_band, count(*) FILTER (sex = 'F') AS female,
    count(*) FILTER (sex = 'M') AS male,
    count(*) FILTER (sex IS NULL OR sex NOT IN ('F', 'M')) AS unstated,
    count(*) / sum(count(*)) OVER (PARTITION BY reg_ans) AS band_share
FROM banded GROUP BY reg_ans, age_band

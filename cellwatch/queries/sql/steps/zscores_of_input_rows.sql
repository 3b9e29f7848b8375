-- The input rows with each channel standardized within its series.
-- uses: input_rows
SELECT
    *,
    (row_number() OVER (PARTITION BY sid ORDER BY day) - 1)::INT AS pos,
    count(*) OVER series AS n_rows,
    CASE WHEN min(COLUMNS('^f[sp]_\d+$')) OVER series < max(COLUMNS('^f[sp]_\d+$')) OVER series
        THEN (COLUMNS('^f[sp]_\d+$') - avg(COLUMNS('^f[sp]_\d+$')) OVER series)
            / stddev_samp(COLUMNS('^f[sp]_\d+$')) OVER series
    END AS '\0_n'
FROM input_rows
WINDOW series AS (PARTITION BY sid)

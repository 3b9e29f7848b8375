-- The series' coverages in a hundred equal bins.
-- uses: build_series_coverage
WITH bins AS (
    SELECT
        bin::INT AS bin,
        low + (high - low) * (bin - 1) / 100 AS lo, low + (high - low) * bin / 100 AS hi
    FROM range(1, 101) AS numbers (bin), (
        SELECT min(avg_steps_percent) AS low, max(avg_steps_percent) AS high
        FROM build_series_coverage
    )
    WHERE low IS NOT NULL
)
SELECT bin, lo, hi, count(avg_steps_percent) AS n_series
FROM bins LEFT JOIN build_series_coverage
    ON avg_steps_percent >= lo - 1e-12 AND (avg_steps_percent < hi - 1e-12 OR bin = 100)
GROUP BY ALL

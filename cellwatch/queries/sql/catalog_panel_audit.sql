-- Every series of the catalog or the panel, with what keeps it from loading well.
-- uses: merged_panel, merged_catalog
WITH sizes AS (
    SELECT sid, count(*) AS n, bool_or(COLUMNS('^fs_\d+$') <> 0)::INT FROM merged_panel GROUP BY sid
), known AS (
    SELECT COLUMNS(lambda name: name <> 'day' AND name NOT SIMILAR TO 'f[sp]_\d+') FROM merged_panel
    UNION BY NAME
    SELECT * EXCLUDE (coverage_rank, somme_bool, avg_steps_percent) FROM merged_catalog
)
SELECT
    known.* EXCLUDE (sid), somme_bool,
    coalesce(n, 0)::INT AS n_days,
    coalesce(list_sum([*COLUMNS('^fs_\d+$')]), 0)::INT AS active_channels,
    CASE
        WHEN coverage_rank IS NULL THEN 'not_in_catalog'
        WHEN n_days = 0 THEN 'not_in_panel'
        WHEN somme_bool IS DISTINCT FROM active_channels THEN 'divisor_differs'
        ELSE 'ok'
    END AS status
FROM known LEFT JOIN merged_catalog USING (sid) LEFT JOIN sizes USING (sid)

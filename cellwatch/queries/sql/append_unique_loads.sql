-- The cell days of the later orders, and whether their month can be appended to the earlier ones.
-- uses: risk_facts, kept_pairs
SELECT
    pair_id, val_1, val_2, day,
    date_trunc('month', day)::DATE AS load_month,
    n_later AS count_tot,
    n_earlier > 0 AS is_conflict,
    max(n_earlier) OVER (PARTITION BY load_month) = 0 AS is_appended,
    if(is_appended, n_later, nullif(n_earlier, 0)) AS stored_count
FROM (
    SELECT
        pair_id, vals[place_1] AS val_1, vals[place_2] AS val_2, day,
        count(*) FILTER (loaded_at < TIMESTAMP '2022-04-01') AS n_earlier,
        count(*) FILTER (loaded_at >= TIMESTAMP '2022-04-01') AS n_later
    FROM risk_facts, kept_pairs
    GROUP BY ALL
)
WHERE n_later > 0

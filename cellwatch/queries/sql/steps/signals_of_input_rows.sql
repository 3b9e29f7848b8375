-- The standardized rows with their count and price signals.
-- uses: zscores_of_input_rows
SELECT
    *,
    coalesce(list_sum([*COLUMNS('^fs_\d+$')]), 0) / nullif(somme_bool, 0) AS mean_count,
    coalesce(list_sum([*COLUMNS('^fp_\d+$')]), 0) / nullif(somme_bool, 0) AS mean_price,
    coalesce(list_sum([*COLUMNS('^fs_\d+_n$')]), 0) / nullif(somme_bool, 0) AS mean_count_n,
    coalesce(list_sum([*COLUMNS('^fp_\d+_n$')]), 0) / nullif(somme_bool, 0) AS mean_price_n
FROM zscores_of_input_rows

-- The input rows, each with the cell whose standardized shares strayed furthest.
-- uses: input_rows, panel_pairs
WITH listed AS (
    SELECT *, [*COLUMNS('^fs_\d+_n$')] AS counts, [*COLUMNS('^fp_\d+_n$')] AS prices
    FROM input_rows
), deviations AS (
    SELECT
        *,
        (sid::JSON::VARCHAR[])[key_1] AS val_1, (sid::JSON::VARCHAR[])[key_2] AS val_2,
        counts[channel + 1] AS count_z, prices[channel + 1] AS price_z,
        coalesce(count_z ** 2, 0) + coalesce(price_z ** 2, 0) AS deviation
    FROM listed, panel_pairs
)
SELECT *, deviation / nullif(sum(deviation) OVER (PARTITION BY sid, day), 0) AS deviation_share
FROM deviations
QUALIFY row_number() OVER (PARTITION BY sid, day ORDER BY round(deviation, 6) DESC, channel) = 1

-- The days on which a panel cell's share of the orders was unusually high.
-- uses: cell_daily_shares, order_calendar
WITH dense AS (
    SELECT channel, val_1, val_2, day, n_orders, coalesce(count_share, 0) AS count_share
    FROM (
        SELECT DISTINCT channel, val_1, val_2 FROM cell_daily_shares
        WHERE val_1 IS NOT NULL AND val_2 IS NOT NULL
    ) JOIN order_calendar ON true LEFT JOIN cell_daily_shares USING (channel, val_1, val_2, day)
), standardized AS (
    SELECT *, (count_share - avg(count_share) OVER cell) / stddev_samp(count_share) OVER cell AS z
    FROM dense
    WINDOW cell AS (PARTITION BY channel, val_1, val_2)
    QUALIFY min(count_share) OVER cell < max(count_share) OVER cell AND count(*) OVER cell >= 14
), detrended AS (
    SELECT *, if(count(*) OVER week = 7, z - avg(z) OVER week, NULL) AS rest, isodow(day) AS phase
    FROM standardized
    WINDOW week AS (
        PARTITION BY channel, val_1, val_2 ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING
    )
), seasons AS (
    SELECT
        channel, val_1, val_2, phase,
        avg(rest) - avg(avg(rest)) OVER (PARTITION BY channel, val_1, val_2) AS seasonal
    FROM detrended
    GROUP BY channel, val_1, val_2, phase
)
SELECT channel, val_1, val_2, day, n_orders, count_share, rest - seasonal AS residual
FROM detrended JOIN seasons USING (channel, val_1, val_2, phase)
WHERE residual > 4 AND n_orders >= 3

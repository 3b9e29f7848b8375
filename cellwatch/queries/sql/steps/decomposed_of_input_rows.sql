-- The signals with all their derived forms.
-- uses: signals_of_input_rows
WITH trends AS (
    SELECT
        *,
        pos % 7 AS phase,
        avg(mean_count_n) OVER recent AS mean_count_ma,
        avg(mean_price_n) OVER recent AS mean_price_ma,
        mean_count_n - avg(mean_count_n) OVER (PARTITION BY day) AS mean_count_t,
        mean_price_n - avg(mean_price_n) OVER (PARTITION BY day) AS mean_price_t,
        mean_count_n + abs(min(mean_count_n) OVER ()) + 1 AS mean_count_s,
        mean_price_n + abs(min(mean_price_n) OVER ()) + 1 AS mean_price_s,
        n_rows >= 14 AND pos BETWEEN 3 AND n_rows - 4 AS has_trend,
        if(has_trend, avg(mean_count_n) OVER week, NULL) AS count_trend,
        if(has_trend, avg(mean_price_n) OVER week, NULL) AS price_trend
    FROM signals_of_input_rows
    WINDOW
        recent AS (PARTITION BY sid ORDER BY pos ROWS 14 PRECEDING),
        week AS (PARTITION BY sid ORDER BY pos ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
), phases AS (
    SELECT sid, phase, avg(mean_count_n - count_trend) AS c, avg(mean_price_n - price_trend) AS p
    FROM trends
    GROUP BY ALL
), seasons AS (
    SELECT
        sid, phase,
        c - avg(c) OVER (PARTITION BY sid) AS count_seasonal,
        p - avg(p) OVER (PARTITION BY sid) AS price_seasonal
    FROM phases
)
SELECT
    *,
    mean_count_n - count_trend - count_seasonal AS mean_count_r,
    mean_price_n - price_trend - price_seasonal AS mean_price_r
FROM trends JOIN seasons USING (sid, phase)

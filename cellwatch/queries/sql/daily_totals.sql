-- Each day's overall measures.
SELECT
    recorded_date::DATE AS day,
    count(*) AS count_tot,
    sum(total_price_ttc)::DOUBLE AS price_sum,
    avg(total_price_ttc) AS price_avg,
    min(total_price_ttc)::DOUBLE AS price_min,
    max(total_price_ttc)::DOUBLE AS price_max
FROM order_facts
GROUP BY ALL

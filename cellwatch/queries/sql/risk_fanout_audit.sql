-- Per day, the orders without a risk row and those with several.
SELECT
    recorded_date::DATE AS day,
    count(*) AS n_orders,
    count(*) - count(matches) AS n_unmatched,
    count(*) FILTER (matches >= 2) AS n_multiplied,
    coalesce(sum(matches - 1), 0)::BIGINT AS extra_rows,
    coalesce(sum((matches - 1) * total_price_ttc), 0)::DECIMAL(38, 2) AS extra_price
FROM order_facts
LEFT JOIN (SELECT idnt_comp_fact, count(*) AS matches FROM account_risk GROUP BY ALL)
    USING (idnt_comp_fact)
GROUP BY ALL

-- The surviving row of every order.
SELECT
    order_id, recorded_date, total_price_ttc, loaded_at,
    count(*) OVER (PARTITION BY order_id) AS deliveries
FROM order_facts
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_at DESC, total_price_ttc DESC NULLS LAST, recorded_date DESC NULLS LAST
) = 1

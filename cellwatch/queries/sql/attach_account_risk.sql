-- Orders with their risk, split by sign.
-- uses: risk_facts
SELECT
    order_id, idnt_comp_fact, total_price_ttc, matched, risk,
    (risk - abs(risk)) / 2 AS risk_neg, greatest(risk, 0) AS risk_pos
FROM risk_facts

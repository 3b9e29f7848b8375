-- The runs of calendar days that each series lacks.
-- uses: loaded_rows
WITH spans AS (
    SELECT
        sid, end_sales_context_sales_ch, concat_type_order, departement,
        logistics_delivery_mode, device_brand_label, departement_livraison,
        min(day) AS first_day, max(day) AS last_day
    FROM loaded_rows
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM loaded_rows
), missing AS (
    SELECT *, day - row_number() OVER (PARTITION BY sid ORDER BY day)::INT AS run
    FROM spans JOIN calendar ON true ANTI JOIN loaded_rows USING (sid, day)
)
SELECT * EXCLUDE (sid, run) FROM (
    SELECT
        * EXCLUDE (day, first_day, last_day),
        min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS n_days,
        CASE WHEN day < first_day THEN 'leading' WHEN day > last_day THEN 'trailing'
            ELSE 'inner'
        END AS kind
    FROM missing
    GROUP BY ALL
)

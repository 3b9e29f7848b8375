-- Every observed series day with that day's statistics of its panel cells.
-- uses: facts, panel_pairs, panel_cell_lists
WITH own_cells AS (
    SELECT DISTINCT
        end_sales_context_sales_ch, concat_type_order, departement,
        logistics_delivery_mode, device_brand_label, departement_livraison, day,
        channel, vals[place_1] AS val_1, vals[place_2] AS val_2
    FROM facts, panel_pairs
), listed AS (
    SELECT
        own_cells.* EXCLUDE (channel, val_1, val_2),
        list(coalesce(stats, repeat([0e0], 13)) ORDER BY channel) AS p
    FROM own_cells
    LEFT JOIN (FROM panel_cell_lists WHERE is_daily) USING (channel, val_1, val_2, day)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (p),
    p[1] AS p1, p[2] AS p2, p[3] AS p3, p[4] AS p4, p[5] AS p5, p[6] AS p6,
    p[7] AS p7, p[8] AS p8, p[9] AS p9, p[10] AS p10, p[11] AS p11, p[12] AS p12
FROM listed

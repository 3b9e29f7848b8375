-- The leading cell of every flagged row.
-- uses: leading_cells_of_flagged_rows
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison, day,
    channel, val_1, val_2, count_z, price_z, deviation_share
FROM leading_cells_of_flagged_rows

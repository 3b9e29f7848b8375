-- The overall and daily statistics of the pair of sales channel and delivery department.
-- uses: cell_measures, build_pair_table
SELECT
    pair_id,
    CASE WHEN is_daily THEN 'daily' ELSE 'overall' END AS grain,
    * EXCLUDE (pair_id, family, is_daily, last_loaded_at)
FROM cell_measures
WHERE family = 'kept' AND pair_id IN (
    SELECT pair_id FROM build_pair_table
    WHERE col_1 = 'end_sales_context_sales_ch' AND col_2 = 'departement_livraison'
)

-- The merged panel rows of catalogued series.
-- uses: merged_panel, merged_catalog
SELECT merged_panel.*, somme_bool, coverage_rank FROM merged_panel JOIN merged_catalog USING (sid)

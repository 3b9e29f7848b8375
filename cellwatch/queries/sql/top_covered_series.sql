-- The 200 best-covered series.
-- uses: merged_catalog
SELECT * EXCLUDE (sid) FROM merged_catalog WHERE coverage_rank <= 200

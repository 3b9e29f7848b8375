-- The kept pairs and the panel pairs in one list.
-- uses: kept_pairs, panel_pairs
SELECT 'kept' AS family, pair_id, place_1, place_2 FROM kept_pairs
UNION ALL
SELECT 'panel', channel, place_1, place_2 FROM panel_pairs

-- The observed series days, with the values of eliminated dimensions set to null.
-- uses: facts, kept_pairs
SELECT DISTINCT
    day, list_transform(vals, lambda value, place: if(place IN places, value, NULL)) AS vals
FROM facts, (SELECT flatten(list([place_1, place_2])) AS places FROM kept_pairs)
WHERE places IS NOT NULL

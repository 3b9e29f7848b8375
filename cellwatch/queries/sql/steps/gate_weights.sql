-- For each unit of each saved layer, the weights of its four gates over [input, state, 1].
WITH entries AS (
    SELECT
        model_name, layer, shape[-1] // 4 AS units,
        list_position(['kernel', 'recurrent_kernel', 'bias'], tensor) AS part,
        unnest(weights)::DOUBLE AS weight, generate_subscripts(weights, 1) - 1 AS n
    FROM model_weights
)
SELECT
    model_name, layer, units, n % units + 1 AS unit,
    list(weight ORDER BY part, n) FILTER (n // units % 4 = 0) AS w_input,
    list(weight ORDER BY part, n) FILTER (n // units % 4 = 1) AS w_forget,
    list(weight ORDER BY part, n) FILTER (n // units % 4 = 2) AS w_candidate,
    list(weight ORDER BY part, n) FILTER (n // units % 4 = 3) AS w_output
FROM entries
GROUP BY ALL

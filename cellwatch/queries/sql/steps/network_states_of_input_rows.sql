-- Each saved model's state on each window after every step: 1 to 5 encode, 6 to 10 decode.
-- uses: residual_windows_of_input_rows, gate_weights
WITH RECURSIVE states AS (
    SELECT model_name, sid, window_id, 0 AS step, x, repeat([0e0], units) AS h, h AS c
    FROM residual_windows_of_input_rows, gate_weights
    WHERE layer = 'encoder' AND unit = 1
    UNION ALL
    SELECT
        model_name, sid, window_id, step + 1, any_value(inputs),
        list(new_h ORDER BY unit), list(new_c ORDER BY unit)
    FROM (
        SELECT
            model_name, sid, window_id, step, unit, if(unit = 1, inputs, NULL) AS inputs,
            memory[unit] / (1 + exp(-list_dot_product(seen, w_forget)))
                + tanh(list_dot_product(seen, w_candidate))
                / (1 + exp(-list_dot_product(seen, w_input))) AS new_c,
            tanh(new_c) / (1 + exp(-list_dot_product(seen, w_output))) AS new_h
        FROM (
            SELECT
                model_name, sid, window_id, step,
                if(step < 5, 'encoder', 'decoder') AS layer,
                if(step = 5, repeat([h], 5), x) AS inputs,
                if(step = 5, [0e0, 0e0], c) AS memory,
                inputs[step % 5 + 1] || if(step = 5, [0e0, 0e0], h) || [1e0] AS seen
            FROM states
            WHERE step < 10
        ) JOIN gate_weights USING (model_name, layer)
    )
    GROUP BY model_name, sid, window_id, step
)
SELECT model_name, sid, window_id, step, h FROM states

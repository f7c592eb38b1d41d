WITH states AS (
    SELECT *, if(present, to_json((city, age))::VARCHAR, NULL) AS state FROM customer_states
    QUALIFY row_number() OVER (PARTITION BY customer_id, edited_at ORDER BY edit_id DESC) = 1
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
            (lag(state) OVER (PARTITION BY customer_id ORDER BY edited_at NULLS FIRST))
)
SELECT customer_id, (count(state) OVER in_time)::INT AS version, city, age,
       edited_at AS valid_from, lead(edited_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY edited_at NULLS FIRST)
QUALIFY present

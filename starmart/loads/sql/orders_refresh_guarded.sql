WITH attempts AS (
    SELECT *, repeated_keys + oversize_orders + oversize_members = 0 AS is_loaded
    FROM order_load_faults
), published AS (
    SELECT *, max(is_update) FILTER (is_loaded) OVER (ORDER BY is_update) AS shown FROM attempts
), contents AS (
    SELECT is_update AS shown, count(*) FILTER (is_complete) AS facts,
           count(DISTINCT restaurant_id) AS members, sum(total) FILTER (is_complete) AS total
    FROM typed_orders
    GROUP BY ALL
)
SELECT if(is_update, 2, 1) AS attempt, if(is_loaded, 'loaded', 'rejected') AS status,
       repeated_keys, oversize_orders, oversize_members, coalesce(facts, 0) AS fact_rows,
       coalesce(members, 0) AS restaurant_rows, total::DECIMAL(20, 2) AS revenue
FROM published LEFT JOIN contents USING (shown)

WITH triples AS (
    SELECT restaurant_id, order_date, [restaurant_name, subzone, city] AS state, count(*) AS votes
    FROM complete_orders
    WHERE restaurant_name || subzone || city IS NOT NULL
    GROUP BY ALL
), daily AS (
    SELECT restaurant_id, order_date, first(state ORDER BY votes DESC, state) AS state,
           sum(votes) AS orders
    FROM triples
    GROUP BY restaurant_id, order_date
), starts AS (
    SELECT restaurant_id, order_date AS valid_from, state FROM daily
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY restaurant_id ORDER BY order_date)
), versions AS (
    SELECT *, row_number() OVER history AS number, lead(valid_from) OVER history AS valid_to
    FROM starts
    WINDOW history AS (PARTITION BY restaurant_id ORDER BY valid_from)
)
SELECT v.restaurant_id, number::INTEGER AS "version", v.state[1] AS restaurant_name,
       v.state[2] AS subzone, v.state[3] AS city, valid_from, valid_to,
       sum(orders)::BIGINT AS orders
FROM versions v JOIN daily d ON v.restaurant_id = d.restaurant_id
WHERE order_date >= valid_from AND (valid_to IS NULL OR order_date < valid_to)
GROUP BY ALL

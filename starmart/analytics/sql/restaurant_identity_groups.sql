WITH RECURSIVE signatures AS (
    SELECT restaurant_id, nullif(lower(COLUMNS(['restaurant_name', 'subzone', 'city'])), ''),
           count(*) AS records
    FROM typed_orders
    WHERE NOT is_update AND restaurant_id IS NOT NULL
    GROUP BY ALL
), links AS (
    SELECT DISTINCT a.restaurant_id AS one, b.restaurant_id AS other
    FROM signatures a JOIN signatures b USING (restaurant_name, subzone, city)
), reachable(restaurant_id, reached) AS (
    SELECT restaurant_id, restaurant_id FROM signatures
    UNION
    SELECT restaurant_id, other FROM reachable JOIN links ON reached = one
), members AS (
    SELECT restaurant_id, min(reached) AS group_id FROM reachable GROUP BY ALL
)
SELECT restaurant_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       sum(sum(records)) OVER (PARTITION BY group_id)::BIGINT AS group_records
FROM members JOIN signatures USING (restaurant_id)
GROUP BY restaurant_id, group_id

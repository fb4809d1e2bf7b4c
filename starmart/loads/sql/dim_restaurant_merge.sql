WITH candidates AS (
    SELECT restaurant_id, restaurant_name, subzone, city
    FROM typed_orders
    WHERE is_update AND restaurant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY restaurant_name, src_pos) = 1
), adopted AS (
    SELECT c.*, if(s.restaurant_id IS NULL, 'inserted', 'updated') AS merge_action
    FROM candidates c LEFT JOIN dim_restaurant s ON c.restaurant_id = s.restaurant_id
    WHERE s.restaurant_id IS NULL
       OR c.restaurant_name < s.restaurant_name
       OR c.restaurant_name IS NOT NULL AND s.restaurant_name IS NULL
)
SELECT * FROM adopted
UNION ALL
SELECT *, 'kept' FROM dim_restaurant ANTI JOIN adopted USING (restaurant_id)

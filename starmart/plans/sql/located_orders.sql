-- The complete orders with their measures, and their restaurant as the dimension has it.
SELECT o.* EXCLUDE (restaurant_name, subzone, city), r.restaurant_name, r.subzone, r.city,
       try_cast(regexp_extract(regexp_replace(distance, '[^0-9.]', '', 'g'), $numeral, 1)
                AS DECIMAL(18, 6)) AS distance_km,
       coalesce(len(string_split(items_in_order, ' x ')) - 1, 0)::INTEGER AS items_count
FROM complete_orders o JOIN dim_restaurant r USING (restaurant_id)

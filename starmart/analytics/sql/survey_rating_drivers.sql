WITH padded AS (
    -- The blank row counts nowhere, and keeps every pair when there are no responses.
    SELECT * FROM dim_customer UNION ALL BY NAME SELECT NULL AS customer_id
), numbers AS (
    SELECT COLUMNS([
        'restaurant_rating', 'delivery_rating', 'age', 'family_size', 'orders_placed',
        'order_value', 'delivery_time', 'ease_convenience', 'health_concern', 'bad_experience',
        'more_offers_discount', 'self_cooking', 'late_delivery', 'poor_hygiene'
    ])::DOUBLE
    FROM padded
), answers AS (
    SELECT * FROM numbers UNPIVOT INCLUDE NULLS (
        answer FOR factor IN (COLUMNS(* EXCLUDE (restaurant_rating, delivery_rating))))
)
SELECT rating, factor, count(answer) AS responses,
       nullif(corr(stars, answer), 'NaN'::DOUBLE) AS correlation
FROM answers UNPIVOT INCLUDE NULLS (stars FOR rating IN (restaurant_rating, delivery_rating))
GROUP BY rating, factor

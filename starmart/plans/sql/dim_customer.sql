WITH typed AS (
    SELECT 'CUS_' || row_number() OVER (ORDER BY src_pos) AS customer_id,
           gender, marital_status, occupation, education, medium_used, meal_category, preference,
           max_wait_time, influence_of_rating,
           try_cast(trunc(try_cast(regexp_extract(
               COLUMNS('^age|family_size|restaurant_rating|delivery_rating|^order'), $numeral, 1
           ) AS DECIMAL(38, 24))) AS INTEGER),
           try_cast(try_cast(regexp_extract(delivery_time, $numeral, 1) AS DECIMAL(18, 0))
                    AS INTEGER) AS delivery_time,
           coalesce(list_position(
               ['Strongly disagree', 'Disagree', 'Neutral', 'Agree', 'Strongly agree'],
               COLUMNS('ease_convenience|health_concern|bad_experience|more_offers_discount')
           ), 3),
           coalesce(lower(regexp_replace(
               COLUMNS('self_cooking|late_delivery|poor_hygiene'), $padding, '', 'g'
           )) IN ('yes', 'true', '1'), false)
    FROM response_texts
)
SELECT customer_id, age, gender, marital_status, occupation, education, family_size, medium_used,
       meal_category, preference, restaurant_rating, delivery_rating, orders_placed, delivery_time,
       order_value, ease_convenience, self_cooking, health_concern, late_delivery, poor_hygiene,
       bad_experience, more_offers_discount, max_wait_time, influence_of_rating
FROM typed
WHERE COLUMNS('^age|family_size|restaurant_rating|delivery_rating|^order') IS NOT NULL

-- RE2 has no lookahead, so each cut is first marked with a character that no text may hold.
WITH pieces AS (
    SELECT src_pos, restaurant_id, unnest(string_split(
        regexp_replace(items_in_order, ', (\d+ x )', chr(65535) || '\1', 'g'), chr(65535)
    )) AS piece
    FROM complete_orders
)
SELECT src_pos, restaurant_id,
       try_cast(split_part(piece, ' ', 1) AS INTEGER) AS quantity,
       regexp_replace(regexp_replace(piece, '^\d+ x ', ''), $padding, '', 'g') AS dish
FROM pieces
WHERE regexp_matches(piece, '^\d{1,6} x ') AND dish <> ''

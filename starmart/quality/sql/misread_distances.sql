WITH shaped AS (
    SELECT distance, distance_km, regexp_replace(
        regexp_replace(lower(regexp_replace(distance, $padding, '', 'g')), $spaces, ' ', 'g'),
        ' ?(\d+\.?\d*|\.\d+) ?', '0'
    ) AS shape, '0(kms?|kilometers?|kilometres?)?' AS plain
    FROM located_orders
)
SELECT distance, CASE
    WHEN distance_km IS NULL THEN 'unreadable'
    WHEN regexp_full_match(shape, plain) THEN NULL
    WHEN regexp_matches(distance, '\d[^\d.]+\d') THEN 'joined_digits'
    WHEN shape IN ('0m', '0meter', '0meters', '0metre', '0metres') THEN 'metres'
    WHEN regexp_full_match(shape, '0[a-z]+') THEN 'other_unit'
    WHEN regexp_full_match(shape, '[<>]=?' || plain) THEN 'bound'
    ELSE 'other_text'
END AS problem, distance_km AS read_as_km, count(*) AS orders
FROM shaped
WHERE distance IS NOT NULL AND problem IS NOT NULL
GROUP BY ALL

WITH items AS (
    SELECT src_pos, dish, count(*) OVER (PARTITION BY dish) AS baskets,
           (SELECT count(DISTINCT src_pos) FROM dish_lines) AS n
    FROM (SELECT DISTINCT src_pos, dish FROM dish_lines)
), ones AS (
    SELECT src_pos, dish, n, baskets / n AS chance FROM items WHERE baskets >= greatest(3, n / 1000)
), twos AS (
    SELECT src_pos, n, [a.dish, b.dish] AS names, a.chance * b.chance AS chance
    FROM ones a JOIN ones b USING (src_pos, n) WHERE a.dish < b.dish
    QUALIFY count(*) OVER (PARTITION BY a.dish, b.dish) >= greatest(3, n / 1000)
), threes AS (
    SELECT src_pos, n, list_append(a.names, dish) AS names, a.chance * b.chance AS chance
    FROM twos a JOIN ones b USING (src_pos, n) WHERE a.names[2] < dish
    QUALIFY count(*) OVER (PARTITION BY a.names, dish) >= greatest(3, n / 1000)
), fours AS (
    SELECT src_pos, n, list_append(a.names, dish) AS names, a.chance * b.chance AS chance
    FROM threes a JOIN ones b USING (src_pos, n) WHERE a.names[3] < dish
    QUALIFY count(*) OVER (PARTITION BY a.names, dish) >= greatest(3, n / 1000)
)
SELECT array_to_string(names, ' | ') AS dishes, len(names)::INTEGER AS set_size,
       count(*) AS baskets, count(*) / n AS support, count(*) / n / min(chance) AS lift
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours)
GROUP BY names, n

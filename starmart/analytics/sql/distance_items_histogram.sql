SELECT least(floor(distance_km), 20)::INTEGER AS km_bin, least(items_count, 10) AS items_bin,
       count(*) AS orders, sum(total)::DECIMAL(20, 2) AS revenue, avg(total) AS avg_total
FROM distance_items_dist
GROUP BY ALL

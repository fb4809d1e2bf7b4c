SELECT restaurant_id, count(*) AS orders,
       quantile_cont(kpt_duration::DOUBLE, 0.5) AS kitchen_p50,
       quantile_cont(kpt_duration::DOUBLE, 0.9) AS kitchen_p90,
       quantile_cont(rider_wait_time::DOUBLE, 0.5) AS wait_p50,
       quantile_cont(rider_wait_time::DOUBLE, 0.9) AS wait_p90
FROM complete_orders
GROUP BY ALL

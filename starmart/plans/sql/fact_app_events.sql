SELECT user_sk, sessionid, "timestamp", event_name, productid, amount, outcome
FROM typed_events e JOIN dim_user u ON e.user_id IS NOT DISTINCT FROM u.user_id

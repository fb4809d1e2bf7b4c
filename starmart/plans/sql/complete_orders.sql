SELECT * FROM typed_orders WHERE is_complete AND NOT is_update

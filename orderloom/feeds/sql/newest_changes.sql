-- Each order's newest change.
SELECT * EXCLUDE (change_id, changed_at, received_at), change_id, changed_at FROM order_feed
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1

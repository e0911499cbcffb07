-- Distinct changes per day and status, and those received more than a day late.
SELECT changed_at::DATE AS day, order_status, count(DISTINCT change_id) AS changes,
    count(DISTINCT change_id) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_changes
FROM order_feed GROUP BY ALL

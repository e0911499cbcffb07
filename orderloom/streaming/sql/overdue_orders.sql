-- Open orders that are past their estimate at the time of the feed's latest change.
-- uses: newest_changes
SELECT order_id, customer_id, order_status, order_estimated_delivery_date,
    date_diff('microsecond', order_estimated_delivery_date, clock) / 86400e6 AS days_overdue
FROM (SELECT *, max(changed_at) OVER () AS clock FROM newest_changes)
WHERE order_status IN ('processing', 'shipped') AND order_estimated_delivery_date < clock

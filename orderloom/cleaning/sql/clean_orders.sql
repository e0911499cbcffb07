-- The orders that pass both rules, with their times parsed.
-- uses: judged_orders, parse_timestamps
SELECT order_id, customer_id, order_status,
    purchased.parsed AS order_purchase_timestamp,
    approved.parsed AS order_approved_at,
    handed_over.parsed AS order_delivered_carrier_date,
    arrived.parsed AS order_delivered_customer_date,
    promised.parsed AS order_estimated_delivery_date
FROM judged_orders o
LEFT JOIN parse_timestamps purchased ON purchased.raw_text = o.order_purchase_timestamp
LEFT JOIN parse_timestamps approved ON approved.raw_text = o.order_approved_at
LEFT JOIN parse_timestamps handed_over ON handed_over.raw_text = o.order_delivered_carrier_date
LEFT JOIN parse_timestamps arrived ON arrived.raw_text = o.order_delivered_customer_date
LEFT JOIN parse_timestamps promised ON promised.raw_text = o.order_estimated_delivery_date
WHERE has_status AND has_customer

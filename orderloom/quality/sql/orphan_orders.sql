-- Orders with a valid status but no known customer.
-- uses: judged_orders
SELECT * EXCLUDE (has_status, has_customer) FROM judged_orders WHERE has_status AND NOT has_customer

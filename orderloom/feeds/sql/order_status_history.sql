-- The unbroken periods that each order spent in one status.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS step,
        row_number() OVER (PARTITION BY order_id, order_status ORDER BY changed_at, change_id) AS step_in_status
    FROM (SELECT DISTINCT * FROM order_feed)
), periods AS (
    SELECT order_id, order_status, min(step) AS first_step, min(changed_at) AS valid_from, count(*) AS changes
    FROM numbered GROUP BY order_id, order_status, step - step_in_status
)
SELECT order_id, row_number() OVER in_order::INT AS period_number, order_status, valid_from,
    lead(valid_from) OVER in_order AS valid_to, changes
FROM periods WINDOW in_order AS (PARTITION BY order_id ORDER BY first_step)

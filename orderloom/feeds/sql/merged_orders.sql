-- The warehouse's orders with every change applied.
-- uses: newest_changes
SELECT * EXCLUDE (changed_at) FROM newest_changes
UNION ALL
SELECT *, NULL FROM wh_orders ANTI JOIN newest_changes USING (order_id)

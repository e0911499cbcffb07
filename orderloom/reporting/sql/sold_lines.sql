-- Lines of delivered orders. Money is in whole cents, so that sums are exact and a half is exactly a half.
-- uses: delivered_orders
SELECT *, (price::DECIMAL(38, 2) * 100)::HUGEINT AS cents FROM wh_order_items JOIN delivered_orders USING (order_id)

-- The ten states with the most revenue.
-- uses: region_breakdown
SELECT row_number() OVER (ORDER BY revenue DESC, customer_state)::INT AS position, *
FROM region_breakdown QUALIFY position <= 10 ORDER BY position

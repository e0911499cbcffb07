-- Categories ranked by revenue and sized against the leader.
-- uses: category_breakdown
SELECT row_number() OVER (ORDER BY revenue DESC, category)::INT AS position, category,
    replace(category, '_', ' ') AS label, revenue, orders, avg_item_price,
    if(revenue > 0, round(100 * round(revenue * 100) / round(max(revenue) OVER () * 100)), 0)::INT AS pct_of_leader
FROM category_breakdown

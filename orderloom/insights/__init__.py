"""Follow-up analyses of revenue, customers, products, baskets and delivery."""

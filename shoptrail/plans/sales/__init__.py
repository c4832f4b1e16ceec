"""Reports on orders, prices, customers and baskets."""

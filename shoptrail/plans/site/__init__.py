"""Reports on the shop's pages and the navigation between them."""

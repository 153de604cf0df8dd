"""Reports on the order history."""

"""Read-only reports on sales, demand, stock and purchasing."""

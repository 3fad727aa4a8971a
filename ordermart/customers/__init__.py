"""Customer analytics: behaviour over time, customer value and campaign targeting."""

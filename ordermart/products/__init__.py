"""Product and seller analytics: market basket analysis, price outliers and seller performance."""

"""The customer feature mart, its order-level transformations and downstream reports."""

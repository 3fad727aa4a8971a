"""Models trained on order data for prediction, segmentation, recommendation and forecasting."""

"""Regional sales time series and order payment analytics."""

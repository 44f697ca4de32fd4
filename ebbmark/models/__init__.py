"""Models trained on warehouse data: factor analysis, clustering, forecasting and probability estimation."""

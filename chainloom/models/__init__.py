"""Models for sender retention, contract classification, segmentation, forecasts and outliers."""

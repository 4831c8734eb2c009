"""Machine learning models for matching, forecasting and recommendation."""

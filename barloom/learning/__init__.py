"""Models fitted to price bars: forecasting, clustering, factor analysis and similarity."""

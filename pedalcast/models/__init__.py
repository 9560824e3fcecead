"""Training, scoring, persistence, validation and explainability for boosted-tree forecasting models."""

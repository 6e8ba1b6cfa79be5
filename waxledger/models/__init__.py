"""Models for imputing missing user-supplied metadata and for forecasting."""

"""Additional forecasting feature tables: per-feed features, calendar lags, next-year features and gap filling."""

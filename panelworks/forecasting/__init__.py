"""Death rate forecasting, the main consumer of the feature tables. Models operate on ln(1 + value)."""

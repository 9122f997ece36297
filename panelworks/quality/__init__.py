"""Data quality checks on the values and names that pass cleaning, and their impact on the features."""

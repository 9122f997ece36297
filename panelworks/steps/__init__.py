"""Individual ingestion, cleaning and feature engineering steps, run over full tables to demonstrate each one."""

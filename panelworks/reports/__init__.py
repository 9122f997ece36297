"""Reports on disease burden and progress in reducing it."""

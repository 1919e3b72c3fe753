"""Models trained on the reports and evaluated on held-out data."""

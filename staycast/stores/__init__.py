"""Tables that persist across jobs: feature groups, data quality history, run tracking and the model registry."""

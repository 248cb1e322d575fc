"""Fitting, tuning, scoring and explaining cancellation classifiers."""

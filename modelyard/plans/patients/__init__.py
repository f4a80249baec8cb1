"""Descriptive statistics and heart failure prediction for patient records."""

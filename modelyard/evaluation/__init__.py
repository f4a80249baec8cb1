"""Evaluation metrics and grading. Every metric can be computed for multiple models or datasets at once."""

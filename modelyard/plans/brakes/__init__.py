"""Classify drivers as aggressive, distracted or good based on their brake events."""

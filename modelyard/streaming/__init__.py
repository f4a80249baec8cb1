"""Scoring with Structured Streaming. Every job can be stopped and resumed without losing or duplicating rows."""

"""Convert raw columns to feature vectors. Transformers are fitted on training data and can be applied to new data."""

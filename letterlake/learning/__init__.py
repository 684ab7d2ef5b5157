"""Model training, validation and explanation. Models trained on the same rows share their scans of the data."""

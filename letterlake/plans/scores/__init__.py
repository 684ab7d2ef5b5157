"""Jobs that evaluate and apply probability scores produced by external models."""

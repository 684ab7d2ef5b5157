"""Jobs that predict whether a municipality reaches the literacy threshold and explain the predictions."""

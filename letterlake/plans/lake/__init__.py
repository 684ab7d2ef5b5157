"""The bronze, silver and gold layers of results and targets."""

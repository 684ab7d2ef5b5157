"""The territorial and socioeconomic context of each municipality."""

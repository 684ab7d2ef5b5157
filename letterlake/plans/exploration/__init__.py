"""Exploratory analysis of the raw results and the base table, and screening of candidate features."""

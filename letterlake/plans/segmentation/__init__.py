"""Segmentation of municipalities into peer groups, derived by clustering or supplied by the programme office."""

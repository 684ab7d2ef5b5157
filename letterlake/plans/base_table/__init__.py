"""The wide modelling table: one row per municipality, with labels and features."""

"""Shared constants for the literacy programme."""

SEED = 42

# Predictors come from the base year; the label comes from the predicted year.
BASE_YEAR = 2023
PREDICTED_YEAR = 2024
VALID_YEARS = (2020, 2030)
PROJECTED_YEARS = range(2025, 2031)

# Minimum percentage of literate pupils for a municipality to be labelled literate.
LITERACY_THRESHOLD = 60.0

# School network codes, as defined by the data publisher.
NETWORK_NAMES = {"0": "total", "2": "estadual", "3": "municipal", "5": "privada"}
STATE_NETWORK = "2"
MUNICIPAL_NETWORK = "3"
PRIVATE_NETWORK = "5"

# National literacy rate targets by year.
NATIONAL_TARGETS = {
    2024: 59.9,
    2025: 64.0,
    2026: 67.0,
    2027: 71.0,
    2028: 74.0,
    2029: 77.0,
    2030: 80.0,
}

BUDGET = 3000.0

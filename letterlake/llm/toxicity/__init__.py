"""Toxicity scores from gradient-boosted trees over dense text features, calibrated by isotonic regression."""

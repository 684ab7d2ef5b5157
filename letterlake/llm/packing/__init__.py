"""Packing tokenised documents into fixed-capacity training sequences."""

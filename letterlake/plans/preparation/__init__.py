"""Standalone preprocessing jobs: train/test splitting, imputation, scaling, encoding and winsorization."""

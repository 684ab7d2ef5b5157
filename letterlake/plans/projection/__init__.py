"""National and municipal literacy rate projections, compared with the 2030 targets."""

"""Comfort models: training frame and scaling (``frame``), MLlib fits and evaluation (``fit``),
and scoring from stored parameters with column expressions (``scoring``)."""

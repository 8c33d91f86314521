"""Relational operators used by the models: cleaning, per-order rollups,
global ordering and data-quality checks."""

"""Demand modeling: time-based splits, encoding, training, evaluation and scoring."""

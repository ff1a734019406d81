"""Fit, store, score, calibrate and explain win probability models."""

"""Keyed splits, Spark ML feature stages, regressors, tuning, scoring and persistence."""

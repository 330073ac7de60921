"""Spark ML models for churn classification, calibration and clustering."""

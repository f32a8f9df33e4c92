"""Fraud model training, scoring, versioning and tracking."""

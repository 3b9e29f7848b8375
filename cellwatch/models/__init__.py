"""Spark ML estimators and transformers for distributed model training and inference."""

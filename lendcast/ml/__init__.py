"""Encoders, regressors and evaluation for the demand model."""

"""Estimators with their fixed parameters, and readers of fitted models."""

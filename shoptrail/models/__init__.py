"""Propensity, segmentation, forecasting and recommendation models trained on the fact table."""

"""Prediction, segmentation and ranking models trained on historical marketplace data."""

"""Approximate metrics from bounded-size sketches, where exact ones would need a large shuffle."""

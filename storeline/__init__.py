"""Retail analytics on Spark: warehouse loads, star schema, sales, inventory,
catalogue preparation, segmentation and synthetic data, batch and streaming."""

__version__ = "0.1.0"

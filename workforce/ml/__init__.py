"""Attrition model and employee segmentation on Spark MLlib."""

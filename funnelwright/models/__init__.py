"""Spark ML models for conversion, lapse, exposure propensity and behavioural segmentation."""

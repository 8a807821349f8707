"""Data-quality audits of the source data and validation of the derived tables."""

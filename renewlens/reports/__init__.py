"""Renewal, churn and lifetime-value reports over the clean tables."""

"""Funnel reports by exposure group, campaign, channel and cohort."""

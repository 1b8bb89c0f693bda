"""Analyses built on the funnel: channel economics, cohorts, in-app behaviour and approximate aggregations."""

"""Predictive models for booking propensity, cancellation risk, forecasting and spend allocation."""

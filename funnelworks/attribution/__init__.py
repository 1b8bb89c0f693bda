"""Alternatives to device-level first-touch attribution for bookings."""

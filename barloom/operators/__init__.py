"""Reusable DataFrame operators for loads, models and analyses."""

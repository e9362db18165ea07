"""Hourly solar generation forecasting for a fleet of plants, built on PySpark."""

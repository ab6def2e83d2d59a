"""Demand time series and statistical forecasts."""

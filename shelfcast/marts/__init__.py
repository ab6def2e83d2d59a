"""Cleaning, staging and the four marts: weekly, monthly, overview and features."""

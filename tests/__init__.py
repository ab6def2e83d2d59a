"""Tests for the shelfcast package."""

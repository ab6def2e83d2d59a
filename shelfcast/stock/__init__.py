"""Inventory planning: stock cover, safety stock, expiry and replenishment."""

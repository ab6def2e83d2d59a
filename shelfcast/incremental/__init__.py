"""Tables updated incrementally, in batches, from feeds with at-least-once delivery."""

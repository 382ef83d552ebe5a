"""Estimates from small mergeable sketches, for metrics too expensive to compute exactly."""

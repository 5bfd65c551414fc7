"""Stateful streaming transformations and the runner that writes their results to tables."""

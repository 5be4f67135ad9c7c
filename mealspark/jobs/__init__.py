"""Batch entry points: each validates its inputs, runs operators and writes the results."""

"""Utilities that keep jobs parallel under data skew and resilient to executor loss."""

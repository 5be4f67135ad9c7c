"""Meal-photo nutrition analytics on Spark.

The package turns a log of meal photos into one row of weight and nutrients per food, keeps that table
up to date, and reports on it. See README.md for an overview of the subpackages.
"""

__version__ = "0.1.0"

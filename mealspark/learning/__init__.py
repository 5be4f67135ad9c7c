"""Models trained on the tables, each with an evaluation metric for held-out data."""

"""Configuration errors that fail a job before it writes. Invalid rows and photos never fail a job."""


class ModelUnavailable(ValueError):
    """The model is unknown or cannot be loaded."""


class InvalidCatalogue(ValueError):
    """The catalogue would cause items to be dropped or duplicated."""

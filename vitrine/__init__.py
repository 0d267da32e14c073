"""vitrine: a Spark engine that turns captured shop pages into a product catalog."""

__version__ = "0.1.0"

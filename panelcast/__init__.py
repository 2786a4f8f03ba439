"""Regional home-price panels, growth features, forecasts and map tables on Apache Spark."""

__version__ = "0.1.0"

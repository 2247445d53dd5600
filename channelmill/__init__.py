"""Marketing-channel reporting on site and app traffic, built on Spark DataFrames."""

__version__ = "0.1.0"

"""A dimensional warehouse for food-delivery data, built from Spark DataFrames."""

__version__ = "0.1.0"

"""Tradewind: collect, load, maintain and analyse a feed of city weather observations on Spark."""

__version__ = "0.1.0"

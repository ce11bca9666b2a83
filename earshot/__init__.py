"""Earshot: build, evaluate and serve artist recommenders from play counts on Apache Spark."""

__version__ = "0.1.0"

"""Harvest, load, clean and serve a catalogue of nested JSON documents with Apache Spark."""

__version__ = "0.1.0"

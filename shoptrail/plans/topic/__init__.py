"""Archiving, cleaning and monitoring the topic."""

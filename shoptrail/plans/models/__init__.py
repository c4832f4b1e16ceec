"""Predictive models for visitor behaviour and demand."""

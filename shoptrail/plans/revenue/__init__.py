"""The revenue table and its underlying cart lines."""

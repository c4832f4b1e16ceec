"""Session and user flow analysis."""

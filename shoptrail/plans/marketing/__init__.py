"""Traffic source and conversion analytics."""

"""Reusable DataFrame transformations for jobs and reports.

A single device, product, page or ID can account for a third of all rows. To handle this skew, no operator
sends all rows for a key to one task: each either pre-aggregates before the shuffle, or splits the key
into blocks and reconciles results at the block boundaries.
"""

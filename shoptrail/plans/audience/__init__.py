"""Audience analytics: visitor counts, visitor identity and bot detection."""

"""Tests for the corpus operators. All texts, pages and chat turns built by these tests are synthetic."""

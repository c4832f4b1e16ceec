"""Test data builders and simple reference implementations of the library's logic."""

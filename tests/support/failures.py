"""Fault injection for crashing a job at a chosen point."""

from itertools import count
from unittest import mock


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def inject_crash(target, method_name, call_number=1, after_call=False):
    """Return a patch that raises ``SimulatedCrash`` before a method's n-th call, or after it if ``after_call`` is set."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if after_call:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped on purpose")

    return mock.patch.object(target, method_name, wrapper)

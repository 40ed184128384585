"""Fault injection helpers that simulate a node failure partway through a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class InjectedFailure(Exception):
    pass


@contextmanager
def inject_failure(
    owner: object, function: str, after: int = 0, let_finish: bool = False
) -> Iterator[None]:
    """Patch ``function`` on ``owner`` to raise ``InjectedFailure`` on every call after the first ``after`` calls.

    If ``let_finish`` is true, each failing call runs the original function before raising.
    """
    original = getattr(owner, function)
    call_counter = count()

    def failing_wrapper(*args: object, **kwargs: object) -> object:
        if next(call_counter) < after:
            return original(*args, **kwargs)
        if let_finish:
            original(*args, **kwargs)
        raise InjectedFailure

    with patch.object(owner, function, failing_wrapper):
        yield

"""Fault injection helpers that simulate a node failure at a chosen step of a job."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pytest


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stopped_at(
    owner: type, method: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Inject a failure in place of ``method`` calls whose arguments satisfy ``when``, and assert that the block raises it."""
    original_method = getattr(owner, method)

    def fail_on_match(*args: Any, **kwargs: Any) -> Any:
        if when(*args):
            raise InjectedFailure("stopped on purpose")
        return original_method(*args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        monkeypatch.setattr(owner, method, fail_on_match)
        yield


@contextmanager
def stopped_after(owner: type, method: str) -> Iterator[None]:
    """Inject a failure after a call to ``method`` completes, and assert that the block raises it."""
    original_method = getattr(owner, method)

    def call_and_match(*args: Any) -> bool:
        original_method(*args)
        return True

    with stopped_at(owner, method, call_and_match):
        yield


def match_table(table_name: str) -> Callable[..., bool]:
    """Return a predicate that matches method calls on the given data lake table."""
    return lambda table, *_: table.path.endswith(f"/{table_name}")

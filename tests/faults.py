"""Fault injection for simulating a node failure at a chosen step of a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopped_at(owner: object, function: str, call: int = 1) -> Iterator[None]:
    """Patch ``owner.function`` to raise on call number ``call``, and assert the block fails."""
    original = getattr(owner, function)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise OSError("stopped for the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(owner, function, fail_on_nth_call)
        with pytest.raises(Exception, match="stopped for the test"):
            yield

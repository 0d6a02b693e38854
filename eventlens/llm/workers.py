"""What a Python worker keeps between batches."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

State = TypeVar("State")

_kept: dict[str, object] = {}


def kept(name: str, make: Callable[[], State]) -> State:
    """The worker's state under ``name``, made on first use.

    Workers outlive their tasks and serve several jobs of an application. Only one
    state is kept, so a tokenizer's memory is free once another job's tasks begin.
    """
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]

"""What a Python worker keeps from one task to the next."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

from pyspark import TaskContext

_kept: dict[Hashable, Any] = {}
_stage: int | None = None


def kept_for_stage(key: Hashable, make: Callable[[], Any]) -> Any:
    """``make()``, made once for all tasks of a stage in this process.

    What earlier stages kept is let go first, so that the memory of a worker
    does not grow with the number of stages.
    """
    global _stage
    context = TaskContext.get()
    stage = context.stageId() if context else None
    if stage != _stage:
        _kept.clear()
        _stage = stage
    if key not in _kept:
        _kept[key] = make()
    return _kept[key]

"""State that lives as long as a Python worker process."""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable


def kept(key: Hashable, build: Callable[[], object]) -> object:
    """The object built for ``key`` in this process, built on first use.

    Functions reach the workers by value, so a module-level cache would be
    empty in every task.  The process's main module survives between tasks
    (workers are reused), and ``key`` must name the content, not an ``id``.
    """
    store = vars(sys.modules["__main__"]).setdefault("_cuespark_kept", {})
    if key not in store:
        store[key] = build()
    return store[key]

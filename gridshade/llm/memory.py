"""Memory allocation tuning for tasks that create many large, short-lived arrays."""

from collections.abc import Callable, Iterator
from functools import wraps

from numpy._core.multiarray import _set_madvise_hugepage


def on_small_pages[**P, T](step: Callable[P, Iterator[T]]) -> Callable[P, Iterator[T]]:
    """Disable NumPy's huge page requests while the decorated generator runs.

    A virtual machine may return freed huge pages to its host. Every short-lived, multi-megabyte
    array then has to reacquire them, which can cost ten times as much as the computation itself.
    """

    @wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> Iterator[T]:
        previous_setting = _set_madvise_hugepage(False)
        try:
            yield from step(*args, **kwargs)
        finally:
            _set_madvise_hugepage(previous_setting)

    return wrapper

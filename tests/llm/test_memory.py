import pytest
from numpy._core.multiarray import _get_madvise_hugepage

from gridshade.llm.memory import on_small_pages


def test_huge_pages_are_disabled_during_step_and_restored_on_error():
    @on_small_pages
    def failing_step():
        yield _get_madvise_hugepage()
        raise InterruptedError

    original_setting = _get_madvise_hugepage()
    generator = failing_step()
    assert next(generator) is False
    with pytest.raises(InterruptedError):
        next(generator)
    assert _get_madvise_hugepage() == original_setting

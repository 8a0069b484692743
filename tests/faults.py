"""Fault injection for simulating a job crash at a chosen point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


class InjectedFailure(Exception):
    pass


@contextmanager
def inject_failure(
    owner: type, method: str, when: Callable[..., bool] = lambda *args: True
) -> Iterator[None]:
    """Patch ``method`` to raise if its positional args satisfy ``when``, and assert the block fails with that error."""
    original = getattr(owner, method)

    def failing_method(*args, **kwargs):
        if when(*args):
            raise InjectedFailure("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, failing_method)
        yield

"""Fault injection helpers that simulate an application crash at a chosen point in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stopping(
    owner: object, method_name: str, instead: Callable[..., object] | None = None
) -> Iterator[None]:
    """Patch a method of ``owner`` to raise right after it returns, and assert that the block fails.

    If ``instead`` is given, it is called in place of the original method.
    """
    func = instead or getattr(owner, method_name)

    def call_then_raise(*args: object) -> None:
        func(*args)
        raise Stopped("Stopped as planned")

    with patch.object(owner, method_name, call_then_raise):
        with pytest.raises(
            (Stopped, StreamingQueryException), match="Stopped as planned"
        ):
            yield

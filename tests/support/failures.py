"""Fault injection helpers that crash a job at a chosen step."""

from contextlib import contextmanager
from unittest import mock

import pytest

from landfall.storage import SharedPath

CRASH_MESSAGE = "crash made up for the test"


@contextmanager
def crash_at_move(is_fatal):
    """Fail at the first move matching ``is_fatal(source, target)`` and assert the block raises."""
    original_move = SharedPath.move_to

    def move_or_raise(source, target):
        if is_fatal(str(source), str(target)):
            raise OSError(CRASH_MESSAGE)
        original_move(source, target)

    with mock.patch.object(SharedPath, "move_to", move_or_raise):
        with pytest.raises(Exception, match=CRASH_MESSAGE):
            yield


def crash_before_writing(table: str):
    """Fail just before anything is published to ``table`` and assert the block raises."""
    return crash_at_move(lambda _, target: f"/{table.rpartition('.')[2]}/" in target)

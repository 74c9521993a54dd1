"""Fault injection helpers that fail a job after a table's files are written but before they are published."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest.mock import patch

import pytest

from shelfwatch.sources.files import HadoopFileSystem


@contextmanager
def stopped_at_rename(part_of_target: str) -> Iterator[None]:
    """Fail any rename to a path containing ``part_of_target`` and assert that the block raises that error."""
    original_move = HadoopFileSystem.move

    def failing_move(fs: HadoopFileSystem, source: str, target: str) -> None:
        if part_of_target in target:
            raise OSError("simulated stop")
        original_move(fs, source, target)

    with patch.object(HadoopFileSystem, "move", failing_move), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


def expect_publish_failure(table_name: str) -> AbstractContextManager[None]:
    """Inject a failure when ``table_name`` is published and assert that the block raises it."""
    return stopped_at_rename(f"/{table_name}/")

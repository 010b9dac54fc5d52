"""Fault injection for the file moves that commit markers and version files."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest

from airstrata.storage.filesystem import HadoopFileSystem

CRASH_MESSAGE = "stopped by the test"


def stop_before_moving_to(path_fragment: str) -> AbstractContextManager[None]:
    """Inject and expect a failure after rows are written but before they are committed."""
    return _fail_on_move(path_fragment, moved=False)


def stop_after_moving_to(path_fragment: str) -> AbstractContextManager[None]:
    """Inject and expect a failure immediately after rows are committed."""
    return _fail_on_move(path_fragment, moved=True)


@contextmanager
def _fail_on_move(path_fragment: str, moved: bool) -> Iterator[None]:
    """Fail on the first move whose target path contains ``path_fragment``."""
    original_move = HadoopFileSystem.move

    def failing_move(fs: HadoopFileSystem, source: str, target: str) -> None:
        if moved or path_fragment not in target:
            original_move(fs, source, target)
        if path_fragment in target:
            raise OSError(CRASH_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=CRASH_MESSAGE
    ):
        patch.setattr(HadoopFileSystem, "move", failing_move)
        yield

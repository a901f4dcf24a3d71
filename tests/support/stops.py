"""Inject a job failure immediately before or after a commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from tiercast.sources import files


@contextmanager
def fail_at_commit(path: str, skip: int = 0, committed: bool = False) -> Iterator[None]:
    """Inject a failure at a commit to ``path`` and assert that the block raises.

    The first ``skip`` commits succeed. If ``committed`` is set, the next commit is written
    before the failure is raised.
    """
    write_json = files.write_json
    commit_counter = count()

    def write_or_fail(spark, target, content):
        should_fail = (
            target.startswith(f"{path}/_commits/") and next(commit_counter) >= skip
        )
        if committed or not should_fail:
            write_json(spark, target, content)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(files, "write_json", write_or_fail)
        yield

"""Fault injection that simulates a job crash at a chosen commit."""

from contextlib import contextmanager
from itertools import count

import pytest

from resultframe.storage.output import CommitLog


@contextmanager
def stopped_at_commit(nth: int, after_it: bool = False, once=lambda: True):
    """Fail the enclosed job just before its ``nth`` commit, or just after it if ``after_it`` is set.

    Commits are counted across all outputs, but only while ``once()`` returns true.
    """
    original_commit = CommitLog.commit
    commit_counter = count(1)

    def commit_or_fail(*args, **kwargs):
        commit_no = next(commit_counter) if once() else 0
        if commit_no < nth:
            return original_commit(*args, **kwargs)
        if commit_no == nth and after_it:
            original_commit(*args, **kwargs)
        raise RuntimeError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(CommitLog, "commit", commit_or_fail)
        yield

"""Fault injection for simulating job failures at commit time."""

from __future__ import annotations

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from quotemart.sources.files import Folder


@contextmanager
def stopped_at_commit(number: int = 1, after: bool = False):
    """Inject a failure just before (or `after`) commit `number` and assert that the block raises it."""
    original_commit = Folder.create_text
    commit_counter = count(1)

    def commit_or_fail(folder, name, text):
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            original_commit(folder, name, text)
        if should_fail:
            raise OSError("stopped by the test")

    with patch.object(Folder, "create_text", commit_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield

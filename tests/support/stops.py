"""Fault injection helpers that simulate job crashes around table commits."""

from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from chainloom.files import Directory


class Stopped(Exception):
    """A simulated crash injected by a test."""


@contextmanager
def stopped_before_commit(table, skip=0):
    """Allow `skip` commits to `table`, then crash before the next one and expect `Stopped`."""
    original_create_text = Directory.create_text
    allowed_commits = iter(range(skip))

    def create_or_crash(directory, name, text):
        if (
            Path(directory.path).parent.name == table.name
            and next(allowed_commits, None) is None
        ):
            raise Stopped
        original_create_text(directory, name, text)

    with patch.object(Directory, "create_text", create_or_crash), pytest.raises(
        Stopped
    ):
        yield


@contextmanager
def stopping_once_per_table():
    """Simulate a crash immediately after a job's first commit to each table.

    Yields a map from store path to tables that already crashed. Remove an entry to reset its store.
    """
    original_create_text = Directory.create_text
    crashed_tables = defaultdict(set)

    def create_then_crash(directory, name, text):
        original_create_text(directory, name, text)
        table_path = Path(directory.path).parent
        if table_path.name not in crashed_tables[str(table_path.parent)]:
            crashed_tables[str(table_path.parent)].add(table_path.name)
            raise Stopped

    with patch.object(Directory, "create_text", create_then_crash):
        yield crashed_tables

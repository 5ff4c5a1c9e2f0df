"""Fault injection: simulate a crash just before or just after a table commits a write."""

from contextlib import contextmanager
from pathlib import PurePosixPath
from unittest.mock import patch

from chartlake.sources.files import Location


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping(table_name, published):
    """Crash on each write to the named table, except the one that creates the empty table."""
    original_rename = Location.rename_folder

    def rename_with_crash(staging, target):
        *_, name, _, version = PurePosixPath(str(target)).parts
        should_crash = name == table_name and int(version) > 1
        if published or not should_crash:
            original_rename(staging, target)
        if should_crash:
            raise SimulatedCrash(name)

    with patch.object(Location, "rename_folder", rename_with_crash):
        yield

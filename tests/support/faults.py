"""Fault injection helpers for crash recovery tests."""

from __future__ import annotations

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from rowtide.storage import SharedPath

CRASH_MESSAGE = "simulated crash"


@contextmanager
def crash_at_step(step):
    """Raise instead of performing rename number ``step`` (zero-based). Only renames make writes visible or durable."""
    rename_counter = count()
    original_move_to = SharedPath.move_to

    def move_or_crash(source, target):
        if next(rename_counter) == step:
            raise OSError(CRASH_MESSAGE)
        original_move_to(source, target)

    with patch.object(SharedPath, "move_to", move_or_crash):
        yield


@contextmanager
def crash_after_each_write():
    """Raise immediately after a table records the commit of each write."""
    original_create_text = SharedPath.create_text

    def create_then_crash(file, text):
        original_create_text(file, text)
        parent_dir, filename = file.path.split("/")[-2:]
        if parent_dir == "_loads" or (parent_dir == "_versions" and int(filename)):
            raise OSError(CRASH_MESSAGE)

    with patch.object(SharedPath, "create_text", create_then_crash):
        yield


def restart_until_done(job):
    """Restart ``job`` after each simulated crash until it succeeds, and return the crash count."""
    for crash_count in range(50):
        try:
            job()
        except Exception as error:
            if CRASH_MESSAGE not in str(error):
                raise
        else:
            return crash_count
    raise AssertionError("the job makes no progress")


def run_with_crashes(job):
    with crash_after_each_write():
        assert restart_until_done(job), "the job wrote nothing"

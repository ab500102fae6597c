"""Fault injection helpers that fail a job immediately before or after a table is published."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from unittest.mock import patch

from varve.sources.files import Location


class Stop(Exception):
    """Raised to simulate a job crash."""


def fail_before_publish(table: str, nth: int) -> AbstractContextManager[None]:
    """Fail after the table's `nth` load is written but before its manifest is committed."""
    return _inject_publish_failure(table, nth, published=False)


def fail_after_publish(table: str, nth: int) -> AbstractContextManager[None]:
    """Fail after the table's `nth` load is committed but before control returns to the job."""
    return _inject_publish_failure(table, nth, published=True)


@contextmanager
def _inject_publish_failure(table: str, nth: int, published: bool) -> Iterator[None]:
    add_text_file = Location.add_text_file
    load_counter = count(1)

    def add_text_file_or_fail(location: Location, name: str, text: str) -> None:
        should_fail = (
            location.path.endswith(f"/{table}/_manifests") and next(load_counter) == nth
        )
        if published or not should_fail:
            add_text_file(location, name, text)
        if should_fail:
            raise Stop

    with patch.object(Location, "add_text_file", add_text_file_or_fail):
        yield

"""Fault injection helpers that simulate an application crash at a commit or a failed file read."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from funnelwright.sources.files import Folder


@contextmanager
def stopped_at_commit(
    table: str, number: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject and expect a failure just before (or `after`) the block's nth commit to `table`."""
    original_publish = Folder.publish_text
    commit_counter = count(1)

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        should_fail = (
            folder.path.endswith(f"/{table}") and next(commit_counter) == number
        )
        if after or not should_fail:
            original_publish(folder, name, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", publish_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def unreadable(folder: Path, pattern: str) -> Iterator[None]:
    """Temporarily overwrite matching files with zeros so that any job reading them fails."""
    original_contents = {file: file.read_bytes() for file in folder.glob(pattern)}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)

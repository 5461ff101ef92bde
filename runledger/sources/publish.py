"""Atomic output publishing: write to a staging folder, then rename it into place.

Like Spark's streaming checkpoints, this requires a file system with atomic folder renames and a
single writer per output at a time. Existing output is never overwritten.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from runledger.sources.location import Location, ManagedFolder
from runledger.sources.scratch import ScratchScope

PUBLISH_MARKER = "_PUBLISHED"


@contextmanager
def publishing(target: Location, note: Callable[[], str] = str) -> Iterator[Location]:
    """Yield a staging folder that is renamed to `target` only if the block succeeds.

    `note` is called after the block, and its result is written to the publish marker.
    """
    if target.exists():
        raise FileExistsError(f"{target} already exists; choose a new output folder")
    staging = ManagedFolder(target.parent, f"_staging-{target.name}")
    try:
        yield staging
        (staging / PUBLISH_MARKER).write_text(note())
        staging.move_to(target)
    finally:
        staging.remove()


def read_publish_marker(target: Location) -> str | None:
    """Return the contents of the publish marker, or None if `target` is not published."""
    marker = target / PUBLISH_MARKER
    return marker.read_text() if marker.exists() else None


def publish_once(
    target: Location, input_fingerprint: str, write_fn: Callable[[Location], object]
) -> Location:
    """Publish `target` with `write_fn`, unless already published with this `input_fingerprint`.

    This makes job restarts idempotent. Output built from different input is neither reused nor
    overwritten: it raises FileExistsError. Intermediate tables created by `write_fn` are deleted
    when it finishes.
    """
    if read_publish_marker(target) != input_fingerprint:
        with ScratchScope(), publishing(target, lambda: input_fingerprint) as staging:
            write_fn(staging)
    return target

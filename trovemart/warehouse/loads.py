"""Plan the numbered incremental loads of a recurring job, including backfills."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, NamedTuple

from trovemart.sources.operational import Sources
from trovemart.sources.store import Store

# Sentinel that sorts after every timestamp string.
_CAUGHT_UP = "now"


class IncrementalLoad(NamedTuple):
    """A single load and its source data. The load is complete once its ``notes`` are committed."""

    number: int
    sources: Sources
    is_rerun: bool
    notes: dict[str, Any]


def iter_pending_loads(
    sources: Sources,
    store: Store,
    job: str,
    backfill_cutoffs: str,
    watermark: str | None,
) -> Iterator[IncrementalLoad]:
    """Yield one load per cutoff, with the logs received before it, followed by one load with all logs.

    ``backfill_cutoffs`` is a comma-separated list of timestamps. Cutoffs at or before the job's last cutoff or the
    store's arrival-time ``watermark`` are skipped.
    """
    load_number, last_cutoff = store.note(job, (0, ""))
    for cutoff in sorted(backfill_cutoffs.split(",")):
        if max(last_cutoff, watermark or "") < cutoff:
            load_number += 1
            yield IncrementalLoad(
                load_number,
                sources.received_before(cutoff),
                False,
                {job: (load_number, cutoff)},
            )
    yield IncrementalLoad(
        load_number + 1,
        sources,
        last_cutoff == _CAUGHT_UP,
        {job: (load_number + 1, _CAUGHT_UP)},
    )

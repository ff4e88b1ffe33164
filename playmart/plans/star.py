"""Incrementally merge staging tables into the star schema, with one commit per target.

Each target checkpoints the source versions it has merged in the same commit as its rows. The next merge,
or the retry of an interrupted one, resumes from that checkpoint. If another writer changed the target's
rows, or rows were deleted from a source, all staged data is reprocessed.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from concurrent.futures import Future
from functools import cache

from playmart.operators.parallel import job_pool
from playmart.plans.inserts import insert
from playmart.plans.layout import latest_equivalent_version
from playmart.plans.loads import LoadSpec, IncrementalSource, get_star_loads
from playmart.sources.storage import scratch_scope
from playmart.sources.table import Table
from playmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def merge(
    warehouse: Warehouse,
    loads: Sequence[LoadSpec] = get_star_loads(),
    strict: bool = False,
) -> None:
    """Run the loads and commit each target separately, in order.

    A row missing a required value is quarantined, or raises `MissingValueError` if `strict`. After a
    failure, earlier targets stay committed and a retry runs only the remaining work.
    """
    for draft in iter_drafts(warehouse, loads, strict):
        committed = draft.commit()
        log.info(
            "merged into %s, now at version %d", committed.spec.name, committed.version
        )


def iter_drafts(
    warehouse: Warehouse, loads: Sequence[LoadSpec], strict: bool = False
) -> Iterator[Table]:
    """Yield the written but uncommitted result of each load with pending work. Commit each before advancing.

    A load starts as soon as its upstream targets are committed, so several drafts are built concurrently.
    Strict mode runs the loads sequentially instead, since any of them may abort the merge.
    """
    if len({load.target for load in loads}) < len(loads):
        raise ValueError("a merge takes one load per target")
    # Resolve each source once so that all targets read the same snapshot, even during concurrent appends.
    get_snapshot = cache(warehouse.table)
    futures: dict[LoadSpec, Future] = {}
    with job_pool(warehouse.spark) as submit:
        for index, load in enumerate(loads):
            uncommitted = {pending.target for pending in loads[index:]}
            unblocked = [
                pending
                for pending in loads[index:]
                if not strict and uncommitted.isdisjoint(pending.sources)
            ]
            for ready in (load, *unblocked):
                if ready not in futures:
                    futures[ready] = submit(
                        _build_draft,
                        warehouse,
                        ready,
                        list(map(get_snapshot, ready.sources)),
                        strict,
                    )
            if draft := futures[load].result():
                yield draft


def _build_draft(
    warehouse: Warehouse, load: LoadSpec, current: Sequence[Table], strict: bool
) -> Table | None:
    target = warehouse.table(load.target)
    sources = _get_incremental_sources(target, load, current)
    if sources is None:
        sources = [IncrementalSource(table, table.emptied()) for table in current]
        # Reset the quarantine, since a full reprocess quarantines the same rows again.
        target = target.note("set_aside", [])
    elif not any(source.new.parts for source in sources):
        return None
    with scratch_scope():
        draft = insert(
            target.emptied() if load.replaces_target else target,
            load.rows(target, *sources),
            strict,
        )
    checkpoint = {
        "load": load.name,
        "version": target.version + 1,
        "sources": [table.version for table in current],
    }
    return draft.note("merged", checkpoint)


def _get_incremental_sources(
    target: Table, load: LoadSpec, current: Sequence[Table]
) -> list[IncrementalSource] | None:
    """Return the sources split at this load's last checkpoint, or None if a full reprocess is required."""
    checkpoint = target.notes.get("merged")
    if not checkpoint or checkpoint["load"] != load.name:
        return None
    if (
        latest_equivalent_version(target, checkpoint["version"]).version
        != target.version
    ):
        return None
    sources = [
        IncrementalSource(table, latest_equivalent_version(table, version))
        for table, version in zip(current, checkpoint["sources"])
    ]
    return (
        sources if all(source.whole.extends(source.old) for source in sources) else None
    )

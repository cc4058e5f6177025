"""Backfill pending loads from structured staging. A load is the set of staged rows sharing a ``created_at``."""

import math
import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from trialmill.functions.values import timestamp_ntz_literal
from trialmill.operators.keyed import all_not_null
from trialmill.operators.merge import find_inserts_by_load
from trialmill.plans.ingestion import publish_store_view
from trialmill.schema import Feed
from trialmill.sources.warehouse import LOAD_COLUMNS, Warehouse

LOADS_PER_STEP = 1_000
_AUDIT_SCHEMA = (
    "created_at timestamp_ntz, offered_rows bigint, inserted_rows bigint, null_key_rows bigint, "
    "skipped_rows bigint, stored_rows bigint"
)


@dataclass(frozen=True)
class _Step:
    """A replay step covering the pending loads up to ``last_load``, as of staging batch ``last_batch``."""

    last_batch: int
    last_load: datetime

    @property
    def load_id(self) -> str:
        return f"replay_{self.last_batch}_{self.last_load:%Y%m%dT%H%M%S.%f}"

    @classmethod
    def named(cls, load_id: str) -> "_Step | None":
        match = re.fullmatch(r"replay_(\d+)_(\d{8}T[\d.]+)", load_id)
        return cls(int(match[1]), datetime.fromisoformat(match[2])) if match else None


def replay_loads(
    warehouse: Warehouse, feed: Feed, max_loads: int | None = None
) -> DataFrame:
    """Merge each pending load into the store once, oldest first, and return the audit table (one row per load).

    Each step merges multiple loads, with the same result as merging them sequentially. The audit table tracks
    completed loads, so the job can resume after an interruption or after reaching ``max_loads``.
    """
    staging = warehouse.staging(feed)
    store = warehouse.store(feed).create(staging.read().schema, by_load=True)
    audit = warehouse.table(f"load_audit_{feed.name}").create(
        _AUDIT_SCHEMA, by_load=True
    )

    def read_staging_as_of(last_batch: int) -> DataFrame:
        return staging.read().filter(col("load_no") <= last_batch)

    def get_pending_loads(last_batch: int, limit: int) -> list[datetime]:
        loads = (
            read_staging_as_of(last_batch)
            .select("created_at")
            .distinct()
            .join(audit.read(), "created_at", "left_anti")
        )
        return [row.created_at for row in loads.orderBy("created_at").take(limit)]

    def run_step(step: _Step, loads: list[datetime]) -> None:
        load_timestamps = [
            timestamp_ntz_literal(load) for load in loads if load <= step.last_load
        ]
        incoming = read_staging_as_of(step.last_batch).filter(
            col("created_at").isin(load_timestamps)
        )
        inserted = store.append(
            find_inserts_by_load(incoming, store.read(), feed.merge_keys), step.load_id
        )
        existing = store.read().filter(col("load_no") < store.loads()[step.load_id])
        audit.append(
            _build_audit_rows(incoming, inserted, existing, feed), step.load_id
        )

    # Recover steps left without audit rows by a run interrupted between the store and audit appends.
    for step in filter(
        None, map(_Step.named, store.loads().keys() - audit.loads().keys())
    ):
        run_step(step, get_pending_loads(step.last_batch, LOADS_PER_STEP))

    last_batch = staging.next_load_no() - 1
    remaining_quota = math.inf if max_loads is None else max_loads
    while remaining_quota and (
        loads := get_pending_loads(last_batch, min(remaining_quota, LOADS_PER_STEP))
    ):
        run_step(_Step(last_batch, loads[-1]), loads)
        remaining_quota -= len(loads)
    publish_store_view(store)
    return audit.read().drop(*LOAD_COLUMNS)


def _build_audit_rows(
    incoming: DataFrame, inserted: DataFrame, existing: DataFrame, feed: Feed
) -> DataFrame:
    """Build one audit row per load in a replay step. A step has few loads, so the unpartitioned window stays small."""
    combined = incoming.select("created_at").unionByName(
        inserted.select(
            "created_at", (~all_not_null(feed.merge_keys)).alias("null_key")
        ),
        allowMissingColumns=True,
    )
    counts = combined.groupBy("created_at").agg(
        count_if(col("null_key").isNull()).alias("offered_rows"),
        count("null_key").alias("inserted_rows"),
        count_if("null_key").alias("null_key_rows"),
    )
    cumulative_inserts = F.sum("inserted_rows").over(Window.orderBy("created_at"))
    return counts.withColumns(
        {
            "skipped_rows": col("offered_rows") - col("inserted_rows"),
            "stored_rows": existing.agg(count("*")).scalar() + cumulative_inserts,
        }
    )

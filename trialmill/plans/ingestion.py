"""Jobs that ingest records into structured staging and the persistent store."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from trialmill.errors import EmptyBatchError, InputError
from trialmill.functions.values import current_timestamp_literal
from trialmill.operators.keyed import all_not_null, cluster_by_keys
from trialmill.operators.merge import (
    EXACT,
    MergeRule,
    absent_rows,
    find_candidate_matches,
)
from trialmill.operators.ordering import with_ordered_row_id
from trialmill.plans.inputs import (
    FILES,
    STAGING,
    Source,
    quarantine_corrupt_records,
    with_origin,
)
from trialmill.runtime import cached, unique_name
from trialmill.schema import TRIALS, Feed, conform_to_feed_schema
from trialmill.sources import decoding
from trialmill.sources.warehouse import Table, Warehouse, loaded_after

log = logging.getLogger(__name__)


def with_batch_metadata(records: DataFrame, batch_no: int) -> DataFrame:
    """Add lineage columns, ``batch_no`` and a shared UTC ``created_at`` to decoded records for staging or the store."""
    return with_origin(records).withColumns(
        {"created_at": current_timestamp_literal("UTC"), "batch_no": lit(batch_no)}
    )


def publish_store_view(store: Table) -> DataFrame:
    """Publish the store's view, which adds the query timestamp as ``load_time``."""
    return store.publish_view("*, current_timestamp() AS load_time")


def ingest(
    warehouse: Warehouse,
    feed: Feed,
    source: Source,
    batch_id: str,
    strict: bool = False,
    rule: MergeRule = EXACT,
) -> DataFrame:
    """Append a batch to staging, promote new rows to the store, and return the store's view.

    Rerunning with the same ``batch_id`` skips the steps that already completed.
    """
    source.validate(feed, (FILES, STAGING))
    staging = warehouse.staging(feed)
    if batch_id not in staging.loads():
        if source.kind == FILES:
            decoded = decoding.decode_files(source.deliveries(warehouse, feed), feed)
        else:
            decoded = decoding.decode_raw(source.table(warehouse, feed), feed)
        with cached(decoded):
            if decoding.filter_valid_records(decoded).isEmpty():
                raise EmptyBatchError(
                    f"Batch {batch_id} has no readable {feed.name} record."
                )
            records = quarantine_corrupt_records(
                decoded, warehouse.quarantine(feed), strict, batch_id
            )
            staging.create(feed.table_schema, by_load=True).append(
                with_batch_metadata(records, staging.next_load_no()), batch_id
            )
    promote(warehouse, feed, batch_id, rule)
    return warehouse.store(feed).read_view()


def promote(
    warehouse: Warehouse, feed: Feed, load_id: str, rule: MergeRule = EXACT
) -> DataFrame:
    """Insert staged rows whose merge key is not in the store as a single load, and return the inserted rows.

    After an exact merge, the store contains every fully non-null staged key. A high-water mark is recorded so that
    the next merge considers only later loads and rows with a null key column, which never match.
    """
    staging = warehouse.staging(feed)
    staged = staging.read()
    last_staged_load_no = staging.next_load_no() - 1
    store = warehouse.store(feed).create(staged.schema, by_load=True)
    loads, metadata = store.loads(), store.notes()
    if metadata.get("settled_load") and store.only_grew_since(
        metadata["settled_at_load"]
    ):
        staged = staged.filter(
            loaded_after(metadata["settled_load"]) | ~all_not_null(feed.merge_keys)
        )
    candidates = find_candidate_matches(staged, store.read(), feed.merge_keys, rule)
    inserted = store.append(
        cluster_by_keys(
            absent_rows(staged, candidates, feed.merge_keys, rule), feed.merge_keys
        ),
        load_id,
    )
    if load_id not in loads and not rule.ignore_case:
        store.note(
            settled_load=last_staged_load_no,
            settled_at_load=max(loads.values(), default=0) + 1,
        )
    publish_store_view(store)
    log.info("Load %s of %s is finished.", load_id, store.name)
    return inserted


def rebuild_store(
    warehouse: Warehouse, feed: Feed, raw: DataFrame | None = None, strict: bool = False
) -> DataFrame:
    """Overwrite the store from raw staging and return the new rows.

    Trial lines are split on every comma, and at least one must have exactly the expected number of fields.
    An already structured staging table skips decoding.
    """
    raw = warehouse.raw(feed).read() if raw is None else raw
    load_id = unique_name("rebuild")

    def overwrite_store(records: DataFrame) -> DataFrame:
        store = warehouse.store(feed).create(feed.table_schema, by_load=True)
        written = store.replace(
            cluster_by_keys(with_batch_metadata(records, 0), feed.merge_keys), load_id
        )
        publish_store_view(store)
        return written.drop("batch_no", "created_at")

    if feed.raw_column not in raw.columns:
        structured = conform_to_feed_schema(raw, feed, pad=feed is not TRIALS)
        return overwrite_store(with_ordered_row_id(structured)).drop("record_no")
    decoded = (
        decoding.split_trial_lines(raw)
        if feed is TRIALS
        else decoding.decode_safety_documents(raw)
    )
    with cached(decoded):
        if (
            feed is TRIALS
            and decoded.filter(col("width") == decoding.TRIAL_FIELD_COUNT).isEmpty()
        ):
            raise InputError(
                f"No staged trial line has {decoding.TRIAL_FIELD_COUNT} fields."
            )
        return overwrite_store(
            quarantine_corrupt_records(
                decoded, warehouse.quarantine(feed), strict, load_id
            )
        ).drop("record_no")

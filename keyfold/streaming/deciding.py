"""Select the latest change per key in each micro-batch, using a persisted dataset instead of streaming state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from keyfold.functions.columns import columns
from keyfold.operators.change_log import ChangeLogSpec, get_latest_changes
from keyfold.operators.screening import among
from keyfold.sources.commits import CommittedFolder
from keyfold.sources.dataset import Dataset
from keyfold.sources.scratch import materialized
from keyfold.streaming.runner import for_each_increment

# Column holding the stored row that a change replaces; null for a new key.
REPLACED = "_replaced"


def for_each_latest_change(
    changes: DataFrame,
    log_spec: ChangeLogSpec,
    state: Dataset,
    apply: Callable[..., None],
    *stores: CommittedFolder,
) -> DataStreamWriter:
    """Return a stream writer that calls ``apply(rows, **marks)`` with changes newer than any seen for their key.

    ``state`` holds a narrow row for each key's latest change, including deletes. Ordering therefore survives the loss
    of the stream's checkpoint, and a redelivered change is a no-op however late it arrives. Each micro-batch scans
    that dataset but shuffles only the rows for its own keys.

    ``apply`` must commit the markers to the first of ``stores``. They identify the ``state`` commit that the store
    reflects, so a job interrupted between the two commits rolls back the ``state`` commit when it resumes.
    """
    spark, keys = state.spark, list(log_spec.keys)

    def process_batch(batch: DataFrame) -> None:
        base_version = state.mark("unconfirmed_since")
        if (
            base_version is not None
            and stores[0].mark("decided_at") != state.commit_id()
        ):
            state.revert(base_version, unconfirmed_since=None)
        with materialized(
            get_latest_changes(log_spec.usable(batch), log_spec), spark
        ) as latest_changes:
            stored_rows = among(state.read(), latest_changes, keys)
            previous_state = stored_rows.select(
                *columns(keys),
                struct("*").alias(REPLACED),
                log_spec.position().alias("_position"),
            )
            is_newer = col("_position").isNull() | (
                log_spec.position() > col("_position")
            )
            with materialized(
                latest_changes.join(previous_state, keys, "left")
                .filter(is_newer)
                .drop("_position"),
                spark,
            ) as newer_changes:
                if not newer_changes.isEmpty():
                    state.update(
                        keys,
                        newer_changes.select(columns(state.schema.names)),
                        unconfirmed_since=state.version,
                    )
                    apply(newer_changes, decided_at=state.commit_id())
                    state.set_marks(unconfirmed_since=None)

    return for_each_increment(changes, process_batch, *stores, state)

"""Apply the source's change log (CDC) to capture the updates and deletes key-based ingestion misses.

``change_id`` defines the order of changes. A ``delete`` op removes a customer, and any other op
upserts the full row. Deleted customers remain in the stored table as tombstones, so that an older,
late-arriving change cannot reinsert them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopquay.customers.segment import DEFAULT_SEGMENT, Segment
from shopquay.operators.groups import greatest_per_key
from shopquay.operators.scans import with_previous_value
from shopquay.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_COLUMNS, require_columns
from shopquay.sources.merged import MergedTable, id_range_bucket
from shopquay.workspace import materialize

_INITIAL_CHANGE_ID = -(2**63)


def build_initial_states(customers: DataFrame) -> DataFrame:
    """Convert customers to state rows that precede any change. Customer ids must be unique."""
    return require_columns(customers, CUSTOMER_COLUMNS).select(
        *CUSTOMER_COLUMNS,
        F.lit(None).cast("long").alias("last_change_id"),
        F.lit(False).alias("is_deleted"),
    )


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert each change to its resulting state row. Deletes become tombstones."""
    return changes.select(
        "id",
        *[
            F.when(~_is_delete(), F.col(name)).alias(name)
            for name in CUSTOMER_ATTRIBUTES
        ],
        F.col("change_id").alias("last_change_id"),
        _is_delete().alias("is_deleted"),
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state for each customer."""
    return greatest_per_key(states, ["id"], ["last_change_id"])


def get_customer_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the customer state table stored at ``path``."""
    return MergedTable(spark, path, latest_states, id_range_bucket("id"))


def merge_changes(table: MergedTable, changes: DataFrame) -> None:
    """Upsert ``changes`` in one commit, tolerating out-of-order and duplicate deliveries."""
    table.upsert(changes_to_states(changes))


def read_current_customers(table: MergedTable) -> DataFrame:
    """Read the non-deleted customers, including their ``last_change_id``."""
    return table.read().where(~F.col("is_deleted")).drop("is_deleted")


def build_state_history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the full customer history (SCD Type 2) for point-in-time queries by change id.

    A state is valid from ``from_change_id`` (inclusive, null for the initial state) to
    ``to_change_id`` (exclusive, null if current). A delete closes a state without opening another.
    """
    states = build_initial_states(customers).unionByName(
        changes_to_states(changes).distinct()
    )
    change_id = F.col("last_change_id")
    newest_first_keys = {
        "is_initial": change_id.isNull(),
        "recency": F.bitwise_not(change_id),
    }
    keyed_states = materialize(states, "customer-states").withColumns(newest_first_keys)
    return (
        with_previous_value(
            keyed_states, ["id"], list(newest_first_keys), change_id, "to_change_id"
        )
        .where(~F.col("is_deleted"))
        .select(*CUSTOMER_COLUMNS, change_id.alias("from_change_id"), "to_change_id")
    )


def find_membership_changes(
    customers: DataFrame, changes: DataFrame, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Return the changes at which a customer ``entered`` or ``left`` the segment."""
    initial_members = customers.where(segment.matches()).select(
        "id",
        F.lit(_INITIAL_CHANGE_ID).alias("change_id"),
        F.lit(0).alias("is_change"),
        F.lit(True).alias("is_member"),
    )
    membership_updates = changes.select(
        "id",
        "change_id",
        "changed_at",
        F.lit(1).alias("is_change"),
        (~_is_delete() & segment.matches()).eqNullSafe(True).alias("is_member"),
    ).distinct()
    history = materialize(
        membership_updates.unionByName(initial_members, allowMissingColumns=True),
        "memberships",
    )
    order_by = ["change_id", "is_change"]
    movement = F.when(F.col("is_member"), "entered").otherwise("left")
    return (
        with_previous_value(history, ["id"], order_by, F.col("is_member"), "was_member")
        .where(F.col("is_change") == 1)
        .where(F.col("is_member") != F.coalesce("was_member", F.lit(False)))
        .select("change_id", "id", "changed_at", movement.alias("movement"))
    )


def _is_delete() -> Column:
    return F.col("op") == "delete"

"""Maintain an SCD Type 2 address history from the stream of moves.

A late-arriving move can split an existing version or make a later one redundant. All valid moves are therefore
retained, the history is rebuilt for each user with a new move, and only the changed versions are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trovemart.operators.differences import (
    get_deleted_keys,
    diff_by_key,
    get_upserted_rows,
)
from trovemart.operators.skew import lookup_join
from trovemart.sources.operational import SCHEMAS, Sources
from trovemart.sources.scratch import materialize
from trovemart.sources.store import Change, Store, Table
from trovemart.warehouse.moves import build_address_versions, validate_moves
from trovemart.warehouse.tables import MOVE_REJECTS

VALID_MOVES = Table("valid_moves", SCHEMAS["user_move"], key=("move_id",))
ADDRESS_HISTORY = Table(
    "address_history",
    "user_id binary, valid_from timestamp_ntz, end_date timestamp_ntz, city_id binary, is_active boolean",
    key=("user_id", "valid_from"),
)


def address_changes(sources: Sources, store: Store, batch: DataFrame) -> list[Change]:
    """Return the changes that merge a batch of moves into the address history and quarantine invalid moves."""
    validated_moves = materialize(
        validate_moves(
            sources.replacing(user_move=store.unseen(VALID_MOVES, batch.distinct()))
        )
    )
    new_moves = VALID_MOVES.conform(validated_moves.filter("reason IS NULL"))
    affected_users = new_moves.select("user_id").distinct()

    def read_for_affected_users(table: Table) -> DataFrame:
        return lookup_join(store.read(table), affected_users, "user_id", "left_semi")

    versions = build_address_versions(
        read_for_affected_users(VALID_MOVES).unionByName(new_moves), sources.user_table
    )
    history_diff = materialize(
        diff_by_key(
            read_for_affected_users(ADDRESS_HISTORY), versions, ADDRESS_HISTORY.key
        )
    )
    return [
        ADDRESS_HISTORY.upsert(
            get_upserted_rows(history_diff), get_deleted_keys(history_diff)
        ),
        VALID_MOVES.append(new_moves),
        MOVE_REJECTS.append(
            store.unseen(MOVE_REJECTS, validated_moves.filter("reason IS NOT NULL"))
        ),
    ]

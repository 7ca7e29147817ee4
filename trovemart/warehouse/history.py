"""Build the gapless SCD Type 2 history of each user's address and experience level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemart.functions.calendar import timestamp_ntz_literal
from trovemart.functions.classes import LEVELS
from trovemart.operators.ordered import build_scd2_versions
from trovemart.operators.skew import lookup_join
from trovemart.sources.operational import Sources
from trovemart.sources.store import Store
from trovemart.warehouse.moves import get_valid_moves
from trovemart.warehouse.tables import HISTORY_START, USER_HISTORY
from trovemart.warehouse.users import (
    get_city_addresses,
    build_level_versions,
    get_user_addresses,
)


def build_address_history(sources: Sources) -> DataFrame:
    """Return ``user_id, valid_from, end_date, city, country`` for each user's addresses since ``HISTORY_START``."""
    initial_addresses = get_user_addresses(sources).select("user_id", "city", "country")
    moves = get_valid_moves(
        sources.replacing(user_table=initial_addresses.selectExpr("user_id AS id"))
    )
    city_addresses = get_city_addresses(sources, "left").withColumnRenamed(
        "city_id", "city_city_id"
    )
    moves = lookup_join(moves, city_addresses, "city_city_id", census=sources.user_move)
    # The initial address has a null timestamp and move id, so any move at or before HISTORY_START takes precedence.
    states = (
        moves.unionByName(initial_addresses, allowMissingColumns=True)
        .groupBy(
            "user_id",
            F.greatest("moved_at", timestamp_ntz_literal(HISTORY_START)).alias(
                "valid_from"
            ),
        )
        .agg(
            F.max_by(
                F.struct("city", "country"), F.struct("moved_at", "move_id")
            ).alias("address")
        )
    )
    states = states.select("user_id", "valid_from", "address.*")
    return build_scd2_versions(
        states, "user_id", ["city", "country"], census=sources.user_move
    )


def build_user_history(sources: Sources) -> DataFrame:
    """Build one version per interval in which a user's city, country and level are unchanged.

    Each address period is split at the promotions within it. A user has at most three promotions.
    """
    promotions = build_level_versions(sources.treasure_log).groupBy("user_id")
    promotions = promotions.agg(F.collect_list("valid_from").alias("promotions"))
    periods = lookup_join(
        build_address_history(sources),
        promotions,
        "user_id",
        "left",
        census=sources.user_move,
    )
    promotion_times = F.coalesce("promotions", F.array())

    def is_within_period(timestamp: Column) -> Column:
        return (timestamp > F.col("valid_from")) & (
            F.col("end_date").isNull() | (timestamp < F.col("end_date"))
        )

    start_times = F.sort_array(
        F.array_union(
            F.array("valid_from"), F.filter(promotion_times, is_within_period)
        )
    )
    intervals = periods.withColumn("starts", start_times).select(
        "*", F.posexplode("starts").alias("index", "start")
    )
    end_date = F.coalesce(F.get("starts", F.col("index") + 1), "end_date")
    promotion_count = F.size(
        F.filter(promotion_times, lambda timestamp: timestamp <= F.col("start"))
    )
    return intervals.select(
        "user_id",
        F.col("start").alias("valid_from"),
        end_date.alias("end_date"),
        "city",
        "country",
        F.get(F.lit(list(LEVELS)), promotion_count).alias("experience_level"),
        end_date.isNull().alias("is_active"),
    )


def load_user_history(sources: Sources, store: Store) -> None:
    """Overwrite the user history after validating that each user's versions have no overlaps or gaps."""
    store.commit(USER_HISTORY.replace(build_user_history(sources)))

"""Co-bucket facts and user versions so that joins to the only large dimension need no shuffle.

Bucketing by user alone would put all facts of a shared account in one task, so skewed users are salted. Each fact gets
one salt value (``slot``), the user's few versions are replicated across all values, and buckets use user and salt.

Late finds change facts in every month and bucket, so republishing rewrites no files. It appends a delta ``layer`` with
the same bucketing, holding tombstones for the changed facts' old rows along with their new rows. Readers take each fact
from its highest layer (merge-on-read), reusing the sort the join needs anyway. Compacting the facts merges the layers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.operators.sizes import broadcast_if_small, input_bytes
from trovemart.operators.skew import lookup_join
from trovemart.sources.catalog import Catalog, Publication
from trovemart.sources.scratch import materialize
from trovemart.sources.store import Store
from trovemart.warehouse.tables import FOUND_FACT, USER_DIM

FACTS = "facts_by_user"
VERSIONS = "versions_by_user"
BUSY_USERS = "busy_users"
JOINED = "facts_with_users"
FACT_LAYERS_TABLE = "fact_layers"
BUCKET_KEY = ("user_id", "slot")
# date_key is included in the fact's keys so that date filters are pushed down to the file scan.
_FACT_SORT_COLUMNS = ("date_key", "fact_key")
BUCKET_BYTES, MIN_BUCKETS = 512 << 20, 8
# Salted keys are hashed into buckets, so each must be much smaller than a bucket to keep bucket sizes balanced.
SALTS_PER_BUCKET = 16


def publish_by_user(store: Store, catalog: Catalog, buckets: int | None = None) -> None:
    """Publish both bucketed tables, the current facts as ``facts_by_user``, and the join as ``facts_with_users``.

    Only facts changed since the last publication are written. The default bucket count doubles as the facts grow.
    """
    facts = store.read(FOUND_FACT)
    versions = store.read(USER_DIM)
    folders = store.folders(FOUND_FACT)
    buckets = buckets or _estimate_bucket_count(facts)
    fact_lineage = [buckets, *folders]
    lineage = [buckets, *folders, *store.folders(USER_DIM)]
    published_lineage = catalog.published_from(
        FACT_LAYERS_TABLE, ([buckets, *folders[: i + 1]] for i in range(len(folders)))
    )
    if published_lineage != fact_lineage or not catalog.is_current(BUSY_USERS, lineage):
        skewed_users = _find_skewed_users(facts, catalog, buckets)
        all_salts = F.expr("explode(sequence(0, nvl(slots, 1) - 1))")
        salted_versions = (
            lookup_join(versions, skewed_users, "user_id", "left")
            .withColumn("slot", all_salts)
            .drop("slots")
        )
        layout = {"bucket_by": BUCKET_KEY, "buckets": buckets}
        publications = [
            Publication(VERSIONS, salted_versions, lineage, **layout),
            Publication(BUSY_USERS, skewed_users, lineage),
        ]
        if published_lineage != fact_lineage:
            salted_facts = _add_salt(facts, skewed_users).withColumn(
                "is_removed", F.lit(False)
            )
            layer = 0
            if published_lineage:
                salted_facts = _get_changed_facts(
                    salted_facts, catalog, fact_lineage[len(published_lineage) :]
                )
                layer = len(folders)
            layout |= {
                "sort_by": _FACT_SORT_COLUMNS,
                "keeps_other_partitions": bool(published_lineage),
            }
            publications.append(
                Publication(
                    FACT_LAYERS_TABLE,
                    salted_facts.withColumn("layer", F.lit(layer)),
                    fact_lineage,
                    "layer",
                    **layout,
                )
            )
        catalog.publish(*publications)
    version_columns = ", ".join(
        f"v.{name}" for name in versions.columns if name not in facts.columns
    )
    # Compare user_key by subtraction: a plain equality would make it a join key and trigger a shuffle.
    join_condition = (
        "f.user_id = v.user_id AND f.slot = v.slot AND f.user_key - v.user_key = 0"
    )
    join_sql = f"SELECT f.*, {version_columns} FROM {catalog.name_of(FACTS)} f JOIN {catalog.name_of(VERSIONS)} v ON {join_condition}"
    catalog.define_views({FACTS: _build_current_facts_sql(catalog), JOINED: join_sql})


def join_user_version_as_of(
    catalog: Catalog, df: DataFrame, time_expr: str
) -> DataFrame:
    """Join rows with ``log_id`` and ``user_id`` to the user version valid at ``time_expr``. Only ``df`` is shuffled."""
    versions = catalog.read(VERSIONS)
    joined = _add_salt(df, catalog.read(BUSY_USERS)).join(versions, list(BUCKET_KEY))
    return joined.filter(
        f"valid_from <= {time_expr} AND (end_date IS NULL OR {time_expr} < end_date)"
    )


def _get_changed_facts(
    facts: DataFrame, catalog: Catalog, new_folders: list[str]
) -> DataFrame:
    """Return the current ``facts`` for the log IDs in ``new_folders``, plus tombstones for their published rows."""
    changed_ids = (
        catalog.spark.read.schema("log_id binary")
        .option("recursiveFileLookup", "true")
        .parquet(*new_folders)
    )
    changed_ids = broadcast_if_small(materialize(changed_ids.distinct()))
    tombstones = (
        catalog.read(FACT_LAYERS_TABLE)
        .filter("NOT is_removed")
        .drop("layer")
        .withColumn("is_removed", F.lit(True))
    )
    return materialize(
        facts.unionByName(tombstones)
        .join(changed_ids, "log_id", "left_semi")
        .select(*facts.columns)
    )


def _build_current_facts_sql(catalog: Catalog) -> str:
    window_spec = f"PARTITION BY {', '.join(BUCKET_KEY + _FACT_SORT_COLUMNS)} ORDER BY layer DESC, is_removed"
    ranked_sql = f"SELECT *, row_number() OVER ({window_spec}) AS depth FROM {catalog.name_of(FACT_LAYERS_TABLE)}"
    return f"SELECT {', '.join(FOUND_FACT.schema.names)}, slot FROM ({ranked_sql}) WHERE depth = 1 AND NOT is_removed"


def _estimate_bucket_count(facts: DataFrame) -> int:
    max_buckets = int(
        facts.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    return min(
        max(1 << ((input_bytes(facts) or 0) // BUCKET_BYTES).bit_length(), MIN_BUCKETS),
        max_buckets,
    )


def _find_skewed_users(facts: DataFrame, catalog: Catalog, buckets: int) -> DataFrame:
    """Return ``user_id, slots`` for users who need more than one salt value.

    A user's salt count never decreases, so previously published facts still join to new versions.
    """
    salt_count = F.ceil(
        F.count("*") * (buckets * SALTS_PER_BUCKET) / max(facts.count(), 1)
    ).cast("int")
    skewed_users = (
        facts.groupBy("user_id").agg(salt_count.alias("slots")).filter("slots > 1")
    )
    if catalog.has(BUSY_USERS):
        skewed_users = (
            skewed_users.unionByName(catalog.read(BUSY_USERS))
            .groupBy("user_id")
            .agg(F.max("slots").alias("slots"))
        )
    return materialize(skewed_users)


def _add_salt(df: DataFrame, skewed_users: DataFrame) -> DataFrame:
    salt = F.expr("int(pmod(xxhash64(log_id), nvl(slots, 1)))")
    return (
        lookup_join(df, skewed_users, "user_id", "left")
        .withColumn("slot", salt)
        .drop("slots")
    )

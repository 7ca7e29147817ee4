"""Tests that published tables persist across Spark applications, using an embedded metastore opened by one process at a time."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from pyspark.sql import SparkSession

from trovemart.session import build_session
from trovemart.sources.catalog import Catalog, Publication

LAYOUTS = {
    "plain": {},
    "parted": {"partition_by": "tens"},
    "bucketed": {"bucket_by": ("id",), "buckets": 2},
    "layered": {"partition_by": "tens", "bucket_by": ("id",), "buckets": 2},
}


def run_in_separate_application(
    work: Callable[[SparkSession, str], object], folder: str
) -> object:
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(with_metastore, work, folder).result()


def with_metastore(work: Callable[[SparkSession, str], object], folder: str) -> object:
    spark_conf = {
        "spark.sql.catalogImplementation": "hive",
        "spark.hadoop.javax.jdo.option.ConnectionURL": f"jdbc:derby:{folder}/metastore;create=true",
        "spark.hadoop.hive.exec.scratchdir": f"{folder}/hive",
        "spark.driver.extraJavaOptions": f"-XX:TieredStopAtLevel=1 -Dderby.stream.error.file={folder}/derby.log",
        "spark.sql.warehouse.dir": f"{folder}/warehouse",
        "spark.sql.shuffle.partitions": "2",
    }
    with build_session("local[2]", spark_conf) as spark:
        jvm_process = spark.sparkContext._gateway.proc
        result = work(spark, folder)
    # The metastore stays locked until the JVM exits, which happens when its stdin is closed.
    jvm_process.communicate(timeout=120)
    return result


def publish_twice(spark: SparkSession, folder: str) -> None:
    catalog = Catalog(spark, "mart", f"{folder}/published")
    for ids in ("1, 11, 21", "1, 12"):
        df = spark.sql(f"SELECT explode(array({ids})) AS id")
        df = df.selectExpr(
            "id", "TIMESTAMP_NTZ '2020-01-01' AS since", "int(id div 10) AS tens"
        )
        publications = [
            Publication(name, df, [ids], **layout) for name, layout in LAYOUTS.items()
        ]
        catalog.publish(
            *publications, Publication("timeless", df.drop("since"), [ids], "tens")
        )
    catalog.define_views({"large": "SELECT * FROM mart.layered WHERE id > 10"})


def read_by_name(spark: SparkSession, folder: str) -> dict[str, list[int]]:
    table_names = (row.tableName for row in spark.sql("SHOW TABLES IN mart").collect())
    return {
        name: sorted(
            row.id for row in spark.sql(f"SELECT * FROM mart.{name}").collect()
        )
        for name in table_names
    }


def test_separate_application_reads_latest_version_by_table_name(tmp_path):
    run_in_separate_application(publish_twice, str(tmp_path))
    ids_by_table = run_in_separate_application(read_by_name, str(tmp_path))
    assert ids_by_table == {
        **dict.fromkeys([*LAYOUTS, "timeless"], [1, 12]),
        "large": [12],
    }

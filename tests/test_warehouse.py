"""Building, restarting and refreshing the star schema."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import (
    day,
    hex_id,
    binary_id,
    make_log_row,
    make_minimal_tables,
    write_sources,
)
from trovemart.functions.text import hex_encode_ids
from trovemart.plans import reports, warehouse
from trovemart.sources.operational import SchemaMismatch, Sources, table_path
from trovemart.sources.store import Store
from trovemart.warehouse import facts, tables, weather


def read_surrogate_keys(store, table, surrogate_key_col, *natural_key_cols) -> dict:
    return {
        row[1:]: row[0]
        for row in collect_rows(
            store.read(table).select(
                surrogate_key_col, *(natural_key_cols or table.key)
            )
        )
    }


def test_report_fails_on_empty_store(spark, store):
    with pytest.raises(FileNotFoundError):
        reports.finds_by_week(spark, "unused", store.root)


@pytest.mark.parametrize(
    "job",
    [
        warehouse.date_dim_load,
        warehouse.type_dim_load,
        warehouse.treasure_dim_load,
        warehouse.user_dim_load,
        warehouse.found_fact_all_finds,
    ],
    ids=lambda job: job.__name__,
)
def test_load_is_idempotent(spark, tmp_path, store, job):
    source_dir = write_sources(tmp_path, **make_minimal_tables())
    first_run_rows = collect_rows(job(spark, source_dir, store.root))
    assert first_run_rows
    assert_rows(job(spark, source_dir, store.root), first_run_rows)


def test_each_find_is_loaded_or_rejected_with_first_matching_reason(
    spark, tmp_path, store
):
    invalid_logs = {
        "no_date": make_log_row(21, datetime(2040, 1, 2), hunter=9),
        "no_user": make_log_row(22, day(20), hunter=9, treasure=9),
        "no_treasure": make_log_row(23, day(20), treasure=9),
        "no_stage": make_log_row(24, day(20), treasure=2),
        "bad_type": make_log_row(25, day(20), treasure=3),
        "bad_measure": (
            binary_id(26),
            binary_id(1),
            binary_id(1),
            2,
            datetime(2000, 1, 1),
            day(20),
            day(20),
        ),
    }
    source_tables = make_minimal_tables()
    source_tables["treasure"] += [
        (binary_id(2), 5, 0, None, None),
        (binary_id(3), 5, 0, None, None),
    ]
    source_tables["treasure_stages"] += [(binary_id(3), binary_id(1))]
    source_tables["treasure_log"] += [
        *invalid_logs.values(),
        *invalid_logs.values(),
        make_log_row(27, day(20), kind=1),
    ]
    source_dir = write_sources(tmp_path, **source_tables)
    expected = [(row[0].hex().upper(), reason) for reason, row in invalid_logs.items()]
    expected += [(hex_id(log_id), "version_boundary") for log_id in (1, 4, 11)]

    assert_rows(warehouse.found_fact_rejects(spark, source_dir, store.root), expected)
    facts_df = warehouse.found_fact_load(spark, source_dir, store.root)
    assert min(collect_rows(facts_df)) == (
        hex_id(2),
        hex_id(1),
        "Amateur",
        95,
        2,
        20210102,
        600,
        15,
        1,
    )
    store = Store(spark, store.root)
    facts.load_found_facts(Sources.parquet(spark, source_dir), store)
    assert_rows(hex_encode_ids(store.read(tables.FOUND_FACT_REJECTS)), expected)
    assert store.read(tables.FOUND_FACT).count() == 9


@pytest.mark.parametrize(
    ("first_session", "days"),
    [(datetime(2039, 12, 30, 8), 3), (datetime(2040, 1, 2, 8), 0)],
)
def test_date_dim_range_is_inclusive(spark, tmp_path, first_session, days):
    assert (
        warehouse.date_dim_load(
            spark,
            write_sources(tmp_path, treasure_log=[make_log_row(1, first_session)]),
        ).count()
        == days
    )


def test_late_find_renumbers_subsequent_finds(spark, tmp_path):
    source_tables = make_minimal_tables()
    source_tables["treasure_log"].append(
        make_log_row(13, day(3.5), received=datetime(2022, 1, 1))
    )
    changes_df = warehouse.found_fact_increment(
        spark, write_sources(tmp_path, **source_tables)
    )
    assert_rows(
        changes_df.select("log_id", "action", "new_level"),
        [
            (hex_id(4), "insert", "Professional"),
            (hex_id(10), "delete", None),
            (hex_id(11), "insert", "Pirate"),
        ],
    )


def test_rejected_find_is_loaded_once_earlier_session_extends_date_dim(spark, tmp_path):
    backdated_logs = [
        (*make_log_row(n, day(n))[:4], day(3), day(n), day(3)) for n in (1, 2)
    ]
    not_found_log = make_log_row(
        3, day(1), hunter=9, kind=0, received=datetime(2022, 1, 1)
    )
    source_dir = write_sources(
        tmp_path,
        **make_minimal_tables(
            treasure_log=[*backdated_logs, make_log_row(4, day(4)), not_found_log]
        ),
    )
    assert_rows(
        warehouse.found_fact_increment(spark, source_dir).select("log_id", "action"),
        [(hex_id(2), "insert")],
    )


def test_source_rows_violating_constraints_are_stored(spark, tmp_path, store):
    source_dir = write_sources(
        tmp_path,
        **make_minimal_tables(city=[(binary_id(1), "Lost", None, None, None, "ZZ")]),
    )
    report_df = warehouse.source_constraint_report(
        spark, source_dir, store.root
    ).filter("violations > 0")
    assert_rows(
        report_df,
        [
            ("city", "country_code", "dangling", 1, 1),
            ("treasure", "owner_id", "null", 1, 1),
        ],
    )
    records = dict(
        collect_rows(
            Store(spark, store.root)
            .read(tables.SOURCE_VIOLATIONS)
            .select("table_name", "record")
        )
    )
    assert '"city_name":"Lost"' in records["city"]


def test_source_with_mismatched_schema_is_rejected(spark, tmp_path):
    source_dir = write_sources(tmp_path)
    pq.write_table(
        pa.table({"code": [1], "name": ["Alpha"]}), table_path(source_dir, "country")
    )
    with pytest.raises(
        SchemaMismatch, match="code should be string but is bigint; code3 .* missing"
    ):
        warehouse.source_constraint_report(spark, source_dir)

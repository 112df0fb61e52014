"""Tests for the on-disk output and idempotency of the batch jobs."""

import json
from collections import Counter

import pandas as pd
import pytest

from tests.builders import (
    line,
    message,
    make_raw_message,
    stored,
    table,
    to_sorted_tuples,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tillroll import plans
from tillroll.jobs import upkeep
from tillroll.jobs.monthly_gold import MonthlyGold
from tillroll.operators import dashboard, line_spend, prices, ticket_spend
from tillroll.plans.sql import load_statement
from tillroll.schemas import TICKET_FIELDS
from tillroll.sources.layers import read_silver
from tillroll.sources.plain import load
from tillroll.sources.tables import DataFolder
from tillroll.sources.topics import PARTITION_BITS
from tillroll.sources.versioned import VersionedTable

TICKETS = [
    stored(line("Pan", "1", "Panadería"), date="2024-1-5", total=1.0),
    stored(line("Pera", "2", "Fruta"), date="2024-02-05", total=2.0),
    stored(line("Pera", "4", "Fruta"), date="05/02/2024", total=4.0),
    stored(supermarket="Luna", date=None),
]


def written_silver(spark, tmp_path) -> str:
    table(spark, "silver_tickets", TICKETS).write.parquet(f"{tmp_path}/silver")
    return f"{tmp_path}/silver"


def records(directory) -> list[dict]:
    parts = (part.read_bytes() for part in directory.glob("*.json"))
    return [json.loads(row) for part in parts for row in part.splitlines()]


def test_empty_month_filter_returns_no_rows(spark):
    silver_df = table(spark, "silver_tickets", TICKETS)
    assert dashboard.tickets_per_month(silver_df, []).collect() == []
    assert dashboard.tickets_per_month(silver_df).count() == 2


def test_compaction_preserves_rows_and_writes_one_file_per_month(
    spark, tmp_path, awkward_dir
):
    silver_df = DataFolder(spark, awkward_dir).read("silver_tickets")
    for _ in range(2):
        compacted_df = upkeep.compact_by_month(silver_df.repartition(5), str(tmp_path))
    assert_same_rows(read_silver(spark, str(tmp_path)).collect(), silver_df.collect())
    files_per_partition = Counter(
        path.split("/")[-2] for path in compacted_df.inputFiles()
    )
    assert (
        set(files_per_partition.values()) == {1}
        and "month=2024-03" in files_per_partition
    )

    plan = (
        dashboard.filter_by_months(compacted_df, ["2024-03"])
        ._jdf.queryExecution()
        .sparkPlan()
    )
    assert plan.collectLeaves().head().selectedPartitions().partitionCount() == 1


def test_reports_on_nested_silver_match_sql_and_prune_nested_columns(
    spark, tmp_path, awkward_dir, configure
):
    silver_df = DataFolder(spark, awkward_dir).read("silver_tickets")
    nested_df = upkeep.compact_by_month(silver_df, str(tmp_path), nested=True)
    for report in (
        line_spend.spend_by_product,
        line_spend.spend_cube,
        prices.cheapest_supermarket,
        ticket_spend.tax_breakdown,
        ticket_spend.store_basket_profile,
    ):
        assert_matches_sql(
            report(nested_df), load_statement(report.__name__), awkward_dir
        )

    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = (
        line_spend.spend_cube(nested_df)._jdf.queryExecution().executedPlan().toString()
    )
    assert "items:array<struct<name:string,total_price:string,category:string>>" in plan


def test_deduplication_is_idempotent(spark, tmp_path):
    upkeep.deduplicate(
        table(spark, "silver_tickets", [*TICKETS, *TICKETS, {}, {}]), str(tmp_path)
    )
    deduplicated_df = read_silver(spark, str(tmp_path))
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        table(spark, "silver_tickets", [*TICKETS, {}])
    )
    assert set(
        to_sorted_tuples(
            upkeep.deduplicate(deduplicated_df, str(tmp_path)), "max_copies"
        )
    ) == {(1,)}


def test_upsert_replaces_all_matching_rows_and_is_idempotent(spark, tmp_path):
    key_fields = {"date": "2024-03-08", "time": "10:00", "location": "Villa"}
    silver_df = table(
        spark, "silver_tickets", [stored(**key_fields, total=1.0)] * 2 + [stored()] * 2
    )
    incoming_messages = [
        message(1, **key_fields, total=2, currency="EUR"),
        message(2, **key_fields, total=3),
        message(3, **key_fields, supermarket="Luna"),
        message(4, **key_fields, supermarket="null"),
        make_raw_message(5, b"junk"),
    ]
    messages_df = table(spark, "ticket_messages", incoming_messages)
    paths = (f"{tmp_path}/a", f"{tmp_path}/b")
    merged_df = upkeep.merge_tickets(silver_df, messages_df, *paths)
    assert to_sorted_tuples(merged_df, "origin", "msg_offset", "total", "currency") == [
        ("inserted", 3, None, None),
        ("kept", None, None, None),
        ("kept", None, None, None),
        ("updated", 2, 3.0, None),
    ]
    assert to_sorted_tuples(load(spark, paths[1]), "msg_offset") == [(4,), (5,)]

    first_run_rows = to_sorted_tuples(merged_df, *TICKET_FIELDS)
    rerun_df = upkeep.merge_tickets(read_silver(spark, paths[0]), messages_df, *paths)
    assert to_sorted_tuples(rerun_df, *TICKET_FIELDS) == first_run_rows


def test_routes_each_message_to_silver_or_quarantine(spark, tmp_path):
    rows = [
        message(1, line("Pan"), total=0),
        message(2, date="null"),
        make_raw_message(3, b"\xff"),
    ]
    paths = f"{tmp_path}/silver", f"{tmp_path}/held"
    upkeep.quarantine(table(spark, "ticket_messages", rows), *paths)
    assert to_sorted_tuples(read_silver(spark, paths[0]), "supermarket", "total") == [
        ("Sol", 0.0)
    ]
    assert to_sorted_tuples(
        load(spark, paths[1]), "msg_offset", "value", "reasons"
    ) == [
        (2, rows[1]["value"], "bad_date,no_lines,bad_total"),
        (3, b"\xff", "unparsable"),
    ]


def test_monthly_gold_merges_overlapping_batches_across_restarts(spark, tmp_path):
    late_messages = [
        message(n, line("Pera", "0.1", "Fruta"), date="2024-02-20") for n in (1, 2, 3)
    ]
    null_key_messages = [
        message(n, line(None, "null"), supermarket=None, date=None) for n in (4, 5)
    ]
    for batch in (
        late_messages[:2],
        late_messages[:2],
        late_messages[1:] + null_key_messages[:1],
        [],
        null_key_messages,
    ):
        gold = MonthlyGold(spark, str(tmp_path))
        gold.start_from(table(spark, "silver_tickets", TICKETS))
        gold.merge(table(spark, "ticket_messages", batch))
    assert to_sorted_tuples(gold.merged_offsets()) == [(1,), (2,), (3,), (4,), (5,)]
    assert to_sorted_tuples(gold.read()) == [
        (None, None, None, None, 0),
        (None, "Sol", "Fruta", 4.0, 1),
        ("2024-01", "Sol", "Panadería", 1.0, 1),
        ("2024-02", "Sol", "Fruta", 2.3, 4),
    ]


def test_monthly_gold_merges_lagging_partition_exactly_once(
    spark, tmp_path, monkeypatch
):
    def merge(*partition_offsets: tuple[int, int]) -> MonthlyGold:
        offsets = (
            (offset << PARTITION_BITS) + partition
            for partition, offset in partition_offsets
        )
        gold = MonthlyGold(spark, str(tmp_path))
        gold.merge(
            table(spark, "ticket_messages", [message(n, line("Pan")) for n in offsets])
        )
        return gold

    merge((0, 100))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(VersionedTable, "accumulate")
        merge((1, 5))
    assert to_sorted_tuples(
        merge((1, 5), (1, 6), (0, 100)).read(), "total_spent", "num_items"
    ) == [(3.0, 3)]


@pytest.mark.parametrize(
    ("name", "folder"),
    [
        ("stream_gold_latest", "gold"),
        ("stream_gold_cumulative", "gold"),
        ("process_ticket_stream", "gold"),
    ],
)
def test_overwritten_tables_are_plain_parquet_and_do_not_grow(
    spark, tmp_path, sample_dir, name, folder
):
    sizes = set()
    for _ in range(3):
        plans.catalog()[name](spark, sample_dir("sf0.001"), str(tmp_path))
        spark_count = spark.read.parquet(str(tmp_path / folder)).count()
        pandas_count = len(pd.read_parquet(tmp_path / folder))
        sizes.add(
            (
                spark_count,
                pandas_count,
                len(list((tmp_path / folder).rglob("*.parquet"))),
            )
        )
    assert len(sizes) == 1 and spark_count == pandas_count > 0

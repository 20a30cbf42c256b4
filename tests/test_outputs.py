"""Tests for batch job outputs, idempotent reruns and recovery from partial failures."""

from __future__ import annotations

import csv
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from learnscope import Shop
from learnscope.plans.dashboards import jobs as dashboards
from learnscope.plans.ingestion import jobs as ingestion
from learnscope.plans.lifecycle import jobs as lifecycle
from learnscope.plans.profiles.jobs import table_overview
from learnscope.plans.quality import jobs as quality
from learnscope.plans.scoring import jobs as scoring
from learnscope.sources.output import Output
from learnscope.sources.schemas import TABLE_SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    get_file_mtimes,
    read_shop,
    collect_rows,
    write_shop,
)


@pytest.fixture
def out(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "out"))


def get_table_file_mtimes(out: Output, name: str) -> dict[Path, int]:
    mtimes = get_file_mtimes(Path(out.folder) / name)
    assert mtimes
    return mtimes


def run_with_failure_after_write(monkeypatch, table_name: str, run_job) -> None:
    """Run a job, injecting a failure right after it writes ``table_name``."""
    original_write = Output.write

    def write_then_fail(self, table, *args, **kwargs):
        result = original_write(self, table, *args, **kwargs)
        if table == table_name:
            raise OSError("lost the cluster")
        return result

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(Output, "write", write_then_fail)
        run_job()


def make_purchase_line(line_id: int, export_date: str, text: str) -> tuple:
    return line_id, f"{export_date}/purchases.csv", "purchases", export_date, 2, text


def test_csv_import_is_idempotent(spark, awkward_dir, out):
    for _ in range(2):
        lines_df = ingestion.csv_import(spark, awkward_dir, out.folder)
    for name, schema in TABLE_SCHEMAS.items():
        loaded_df = lines_df.where(f"status = 'loaded' AND table_name = '{name}'")
        assert_same_rows(out.read(f"tables/{name}"), loaded_df.select(*schema.names))
    quarantine_df = out.read("quarantine")
    rejected_df = lines_df.where("status != 'loaded'").select("line_id", "status")
    expected_df = rejected_df.join(Shop(spark, awkward_dir).csv_lines, "line_id")
    assert_same_rows(quarantine_df, expected_df.select(*quarantine_df.columns))


def test_table_overview_writes_untruncated_previews(spark, awkward_dir, out):
    table_overview(spark, awkward_dir, out.folder)
    tables = read_shop(awkward_dir)
    for name in TABLE_SCHEMAS:
        first_rows = sorted(tables[name], key=lambda row: row[0])[:5]
        assert_same_rows(out.read(f"previews/{name}"), first_rows)


def test_validation_writes_violations_and_profiles(spark, awkward_dir, out):
    quality.data_validation(spark, awkward_dir, out.folder)
    for name in (
        "logins_before_joining",
        "orphan_logins",
        "orphan_assessments",
        "course_quality",
        "signups_by_quarter",
        "purchase_summary",
        "course_popularity",
    ):
        assert_matches_reference_sql(out.read(name), name, awkward_dir)
    pair_counts_df = out.read("completions_before_purchase")
    pairs_df = pair_counts_df.selectExpr("*", "explode(sequence(1, pairs)) AS n")
    assert_matches_reference_sql(
        pairs_df.drop("pairs", "n"), "completions_before_purchase", awkward_dir
    )


def test_clean_tables_have_no_rows_to_quarantine(spark, awkward_dir, out, tmp_path):
    quarantined_rows = quality.quarantine_bad_rows(
        spark, awkward_dir, out.folder
    ).collect()
    assert len({row.reason for row in quarantined_rows}) == 5
    tables = read_shop(awkward_dir)
    for name in ("purchases", "assessments", "logins"):
        clean_rows = collect_rows(out.read(f"clean/{name}"))
        num_quarantined = sum(
            row.copies for row in quarantined_rows if row.table_name == name
        )
        assert set(clean_rows) <= set(tables[name]) and len(
            clean_rows
        ) + num_quarantined == len(tables[name])
        tables[name] = clean_rows
    assert quality.quarantine_bad_rows(
        spark, write_shop(tmp_path / "clean", **tables)
    ).isEmpty()


def test_rfm_tables_are_written_in_sorted_order(spark, awkward_dir, out, as_if_large):
    scoring.rfm_scoring(spark, awkward_dir, out.folder)

    def read_column(name: str, column: str) -> list:
        return pq.read_table(sorted(get_table_file_mtimes(out, f"{name}.parquet")))[
            column
        ].to_pylist()

    for name in ("recency", "frequency", "monetary"):
        *customer_ids, last_id = read_column(name, "customer_id")
        assert last_id is None and customer_ids == sorted(customer_ids)
        assert_matches_reference_sql(out.read(name), f"{name}_score", awkward_dir)
    scores = read_column("rfm_scores", "rfm_score")
    assert scores == sorted(scores, reverse=True)


def test_csv_exports_are_quoted_and_sorted(spark, awkward_dir, out):
    scoring.segment_customers(spark, awkward_dir, out.folder)
    scoring.segment_distribution(
        spark, awkward_dir, out.folder, segments_dir=out.folder
    )
    for name, sort_column in (
        ("segmentation", "rfm_score"),
        ("segment_distribution", "segment_count"),
    ):
        paths = sorted(get_table_file_mtimes(out, f"{name}.csv"))
        files = [path.read_text("utf-8").splitlines() for path in paths]
        fields = [
            field for lines in files for line in lines for field in line.split(",")
        ]
        assert all(field.startswith('"') and field.endswith('"') for field in fields)
        values = [
            int(row[sort_column]) for lines in files for row in csv.DictReader(lines)
        ]
        assert values == sorted(values, reverse=True)


def test_csv_export_round_trips_through_python_csv_reader(spark, awkward_dir, out):
    for _ in range(2):
        ingestion.csv_export(spark, awkward_dir, out.folder)
    tables = read_shop(awkward_dir)
    for name, schema in TABLE_SCHEMAS.items():
        actual = []
        for path in get_table_file_mtimes(out, f"export/{name}.csv"):
            with path.open(encoding="utf-8", newline="") as file:
                header, *records = csv.reader(file, strict=True)
            assert header == schema.names
            actual += records
        expected = [
            ["" if value is None else str(value) for value in row]
            for row in tables[name]
        ]
        assert sorted(actual) == sorted(expected)


def test_dashboard_refresh_overwrites_existing_tables(
    spark, small_dir, awkward_dir, out
):
    for data_dir in (small_dir, awkward_dir):
        dashboards.executive_overview(spark, data_dir, out.folder)
    table_names = {path.stem for path in Path(out.folder).glob("*.parquet")} - {"kpis"}
    assert len(table_names) == 8
    for name in table_names:
        assert_matches_reference_sql(out.read(name), name, awkward_dir)


def test_pipeline_resumes_without_rerunning_completed_stages(
    spark, awkward_dir, out, monkeypatch
):
    run_pipeline = partial(ingestion.csv_to_segments, spark, awkward_dir, out.folder)
    run_with_failure_after_write(monkeypatch, "recency", run_pipeline)
    mtimes = {
        name: get_table_file_mtimes(out, name)
        for name in ("tables", "validation_report.parquet")
    }

    assert_matches_reference_sql(run_pipeline(), "csv_to_segments", awkward_dir)

    future_df = run_pipeline(as_of=date(2030, 1, 1))
    assert {row.r_score for row in future_df.collect()} == {1}
    assert {name: get_table_file_mtimes(out, name) for name in mtimes} == mtimes


def test_delivery_upsert_is_idempotent(spark, awkward_dir, out, tmp_path):
    input_mtimes = get_file_mtimes(Path(awkward_dir))
    ingestion.delivery_upsert(spark, awkward_dir, out.folder)
    assert get_file_mtimes(Path(awkward_dir)) == input_mtimes
    assert_matches_reference_sql(
        out.read("merged/purchases"), "merged_purchases", awkward_dir
    )

    merged = {name: collect_rows(out.read(f"merged/{name}")) for name in TABLE_SCHEMAS}
    rerun_dir = write_shop(
        tmp_path / "again", **merged, csv_lines=read_shop(awkward_dir)["csv_lines"]
    )
    report_df = ingestion.delivery_upsert(spark, rerun_dir, out.folder)
    assert {row.action for row in report_df.collect()} == {"unchanged"}
    for name, rows in merged.items():
        assert_same_rows(out.read(f"merged/{name}"), rows)


def test_rfm_refresh_aggregates_only_affected_buyers_and_resumes(
    spark, out, tmp_path, monkeypatch
):
    data_dir = write_shop(
        tmp_path / "shop",
        purchases=[(f"P{n}", f"U{n}", "C1", "2024-12-01", 50) for n in range(1, 6)],
        csv_lines=[
            make_purchase_line(1, "2025-01-04", "P1,U2,C1,2023-01-01,5"),
            make_purchase_line(2, "2025-01-06", "P1,U3,C1,2023-01-01,7"),
        ],
    )

    def refresh():
        return ingestion.incremental_rfm_refresh(spark, data_dir, out.folder)

    run_with_failure_after_write(monkeypatch, "totals/2025-01-06", refresh)
    first_batch_mtimes = get_table_file_mtimes(out, "totals/2025-01-04.parquet")
    assert_matches_reference_sql(refresh(), "incremental_rfm_refresh", data_dir)
    assert get_table_file_mtimes(out, "totals/2025-01-04.parquet") == first_batch_mtimes
    affected_df = out.read("totals/2025-01-04").select("customer_id", "total_spent")
    assert_same_rows(affected_df, [("U1", None), ("U2", 55)])

    write_shop(
        tmp_path / "shop",
        csv_lines=[make_purchase_line(3, "2025-01-05", "P1,U4,C1,,9")],
    )
    assert_matches_reference_sql(refresh(), "incremental_rfm_refresh", data_dir)
    assert get_table_file_mtimes(out, "totals/2025-01-04.parquet") == first_batch_mtimes


def test_restatement_overwrites_only_affected_month_partitions(spark, out, tmp_path):
    data_dir = write_shop(
        tmp_path / "shop",
        purchases=[
            ("P1", "U1", "C1", "2024-01-05", 10),
            ("P2", "U1", "C1", "2024-02-05", 20),
        ],
    )
    ingestion.monthly_kpi_restatement(spark, data_dir, out.folder)
    january_mtimes = get_table_file_mtimes(
        out, "monthly_sales.parquet/month=2024-01-01"
    )

    write_shop(
        tmp_path / "shop",
        csv_lines=[make_purchase_line(1, "2025-01-04", "P2,U1,C1,,25")],
    )
    for _ in range(2):
        ingestion.monthly_kpi_restatement(spark, data_dir, out.folder)
        assert_same_rows(
            out.read("monthly_sales").select("month", "purchases", "revenue"),
            [(date(2024, 1, 1), 1, 10), (date(2024, 2, 1), 0, 0), (None, 1, 25)],
        )
    assert (
        get_table_file_mtimes(out, "monthly_sales.parquet/month=2024-01-01")
        == january_mtimes
    )


def test_restatement_zeroes_month_populated_only_by_earlier_delivery(
    spark, out, tmp_path
):
    write_shop(tmp_path / "shop", purchases=[("P1", "U1", "C1", "2024-01-05", 10)])
    for line_id, day in enumerate(("2025-03-05", "2024-01-07")):
        line = make_purchase_line(line_id, "2025-01-04", f"P9,U1,C1,{day},50")
        data_dir = write_shop(tmp_path / "shop", csv_lines=[line])
        ingestion.monthly_kpi_restatement(spark, data_dir, out.folder)
    published_df = out.read("monthly_sales").select("month", "revenue")
    assert_same_rows(published_df, [(date(2024, 1, 1), 60), (date(2025, 3, 1), 0)])


def test_snapshot_partition_is_cleared_when_it_becomes_empty(spark, out, tmp_path):
    period = {"since": date(2024, 3, 31), "as_of": date(2024, 6, 30)}
    for day in ("2024-01-05", "2024-05-05"):
        data_dir = write_shop(tmp_path / day, purchases=[("P1", "U1", "C1", day, 10)])
        result_df = lifecycle.segment_snapshots(spark, data_dir, out.folder, **period)
    for df in (result_df, out.read("segment_snapshots")):
        assert collect_rows(df.select("as_of", "customer_id")) == [
            (date(2024, 6, 30), "U1")
        ]


def test_snapshot_rerun_overwrites_only_its_partition(spark, awkward_dir, out):
    schema = lifecycle.segment_snapshots(spark, awkward_dir, out.folder).schema
    mtimes_before = get_table_file_mtimes(out, "segment_snapshots.parquet")
    day = date(2024, 3, 31)
    lifecycle.segment_snapshots(spark, awkward_dir, out.folder, since=day, as_of=day)

    changed_paths = (
        mtimes_before.keys()
        ^ get_table_file_mtimes(out, "segment_snapshots.parquet").keys()
    )
    assert {path.parent.name for path in changed_paths} == {f"as_of={day}"}
    snapshots_df = out.read("segment_snapshots", schema)
    assert_matches_reference_sql(snapshots_df, "segment_snapshots", awkward_dir)
    migration_df = lifecycle.segment_migration(
        spark, awkward_dir, snapshots_dir=out.folder
    )
    assert_matches_reference_sql(migration_df, "segment_migration", awkward_dir)


def test_incremental_history_matches_full_rebuild(spark, out, tmp_path, monkeypatch):
    data_dir = write_shop(tmp_path / "shop", **generate_edge_case_tables(seed=3))
    lifecycle.segment_history(spark, data_dir, out.folder, as_of=date(2024, 3, 31))
    mtimes_before = get_table_file_mtimes(out, "history_2024-03-31.parquet")

    def merge_history():
        return lifecycle.segment_history(spark, data_dir, out.folder)

    run_with_failure_after_write(monkeypatch, "history_2024-12-31", merge_history)
    assert_matches_reference_sql(merge_history(), "segment_history", data_dir)
    assert get_table_file_mtimes(out, "history_2024-03-31.parquet") == mtimes_before

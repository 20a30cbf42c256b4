"""Tests for reading tables from files, the shared directory and overwrite protection."""

from __future__ import annotations

import csv
import os
import random
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest

from learnscope import Shop
from learnscope.plans.ingestion.jobs import csv_bulk_load, csv_import
from learnscope.session import run_in_parallel, session_settings
from learnscope.sources import storage
from learnscope.sources.output import Output
from learnscope.sources.schemas import TABLE_SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_rows,
    make_table_df,
)


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    header = (
        "course_id,course_name,course_category,course_price,margin_pct,cogs_per_sale"
    )
    text = f'{header}\r\nC1,"Ink, wash ",,99,0.57,42.57\r\n'
    (tmp_path / "courses.csv").write_bytes(text.encode())
    (tmp_path / "customers.csv").write_text("customer_id\nU1\n")
    shop = Shop(spark, str(tmp_path))

    assert collect_rows(shop.courses) == [
        ("C1", "Ink, wash ", None, 99, Decimal("42.57"))
    ]
    with pytest.raises(ValueError, match="joining_date"):
        shop.customers.count()
    with pytest.raises(FileNotFoundError):
        shop.logins.count()


def test_bulk_load_preserves_multiline_records_across_file_splits(spark, tmp_path):
    tables = generate_edge_case_tables()
    dump_dir = tmp_path / "dump"
    # Synthetic titles that look like multiple CSV records, long enough to cross split boundaries.
    tables["courses"] += [
        (f"X{n}", 'C9,"a",b,1,1\r\n\n' * n, "\n", 1, 1) for n in range(1, 90, 8)
    ]
    dump_dir.mkdir()
    for name, schema in TABLE_SCHEMAS.items():
        with (dump_dir / f"{name}.csv").open("w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows(
                row[::-1] for row in [schema.names, *tables[name]]
            )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        csv_bulk_load(spark, str(dump_dir), str(tmp_path / "out"))
    for name, loaded_df in Shop(spark, str(tmp_path / "out")).tables().items():
        expected = [
            [None if value == "" else value for value in row] for row in tables[name]
        ]
        assert_same_rows(loaded_df, make_arrow_table(name, expected))


@pytest.mark.parametrize("line", ["U2", "U2,2024-02-30", 'U2,"2024-01-01', "U2,,"])
def test_malformed_record_error_includes_line_number(spark, tmp_path, line):
    (tmp_path / "customers.csv").write_text(
        f"customer_id,joining_date\nU1,\n{line}\nU3,\n"
    )
    with pytest.raises(ValueError, match="line 3 of .*customers.csv"):
        Shop(spark, str(tmp_path)).customers.count()


def test_every_delivered_file_is_loaded_or_quarantined(spark, tmp_path):
    files = {
        "2025-01-04/customers-002.CSV": "header\r\nU1,2024-01-01\r\n",
        "2025-01-04/customers.txt": "header\nU2,",
        "2025-13-40/customers.csv": "header\nU3,",
        "customers.csv": "header\nU4,",
        "2025-01-04/courses.csv": 'header\nC1,"open\nC2,Oil,Art,1,1\nC3,"two\r\n\nlines",Art,1,1\n',
    }
    for name, text in files.items():
        path = tmp_path / "deliveries" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    writer = Output(spark, str(tmp_path / "out"))
    csv_import(spark, str(tmp_path), writer.folder)

    assert collect_rows(writer.read("tables/customers")) == [("U1", date(2024, 1, 1))]
    titles_df = writer.read("tables/courses").select("course_id", "course_name")
    assert_same_rows(titles_df, [("C2", "Oil"), ("C3", "two\r\n\nlines")])
    expected_quarantined = [(text,) for text in ("U2,", "U3,", "U4,", 'C1,"open')]
    assert_same_rows(
        writer.read("quarantine").select("line_text"), expected_quarantined
    )


def test_views_are_queryable_with_spark_sql(spark, small_dir):
    shop = Shop(spark, small_dir)
    shop.create_views()
    assert (
        spark.sql("SELECT count(*) FROM purchases").first()[0] == shop.purchases.count()
    )


@pytest.mark.parametrize("quote_all", [False, True])
def test_export_round_trips_special_characters_and_edge_case_dates(
    spark, tmp_path, quote_all
):
    # Generate random text from characters that CSV readers often mishandle.
    rng, characters = random.Random(0), 'a ,"\\\r\n\t#\0\ufeff\u2028\x85é😀'

    def random_text() -> str:
        return "".join(rng.choices(characters, k=rng.randint(1, 5)))

    dates = ["0001-01-01", "1582-10-10", "2011-12-30", "9999-12-31"]
    writer = Output(spark, str(tmp_path))
    for name, rows in (
        (
            "courses",
            [
                (random_text(), random_text(), random_text(), None, None)
                for _ in range(3000)
            ],
        ),
        ("customers", [(day, day) for day in dates]),
    ):
        source_df = make_table_df(spark, name, rows)
        assert_same_rows(writer.export(name, source_df, quote_all), source_df)


def test_csv_lines_are_numbered_in_arrival_order_across_file_splits(spark, tmp_path):
    lines = ["a,header", *(f"line {n}" for n in range(400)), "", "last"]
    files = [("2025-01-05", "logins", "-001.csv"), ("2025-01-04", "purchases", ".csv")]
    expected = []
    for mtime, (day, name, suffix) in enumerate(files, 1):
        path = tmp_path / "deliveries" / day / f"{name}{suffix}"
        path.parent.mkdir(parents=True)
        path.write_text("\n".join(lines))
        os.utime(path, (mtime, mtime))
        file_metadata = (f"{day}/{name}{suffix}", name, date.fromisoformat(day))
        expected += [(*file_metadata, *line) for line in enumerate(lines, 1)]

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        lines_df = Shop(spark, str(tmp_path)).csv_lines
    assert_same_rows(
        lines_df, [(line_id, *line) for line_id, line in enumerate(expected, 1)]
    )


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    def materialize_to_file(df) -> Path:
        return Path(urlsplit(storage.materialize(df).inputFiles()[0]).path)

    outer_file = materialize_to_file(spark.range(3))
    with storage.scratch_scope(spark):
        (inner_file,) = run_in_parallel(
            spark, lambda: materialize_to_file(spark.range(3))
        )
        assert inner_file.exists() and inner_file.is_relative_to(
            urlsplit(storage.get_shared_dir(spark)).path
        )
    assert outer_file.exists() and not inner_file.exists()


def test_keep_retains_scratch_table_until_parent_scope_exits(spark):
    with storage.scratch_scope(spark):
        with storage.scratch_scope(spark) as inner_scope:
            retained_df = inner_scope.keep(storage.materialize(spark.range(3)))
        assert retained_df.count() == 3
    assert not storage.exists(spark, retained_df.inputFiles()[0])


def test_shared_dir_requires_configured_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(session)

    session.conf = {"spark.checkpoint.dir": "hdfs:///scratch/"}
    assert storage.get_shared_dir(session) == "hdfs:///scratch"


def test_step_is_skipped_only_if_last_attempt_succeeded_with_same_inputs(
    spark, tmp_path
):
    writer = Output(spark, str(tmp_path))
    step_fn = Mock()
    for inputs in ("a", "a", "b"):
        writer.once("step", inputs, step_fn)
    assert step_fn.call_count == 2

    with pytest.raises(OSError):
        writer.once("step", "c", Mock(side_effect=OSError))
    writer.once("step", "b", step_fn)
    assert step_fn.call_count == 3


def test_writer_rejects_output_dir_with_unrelated_files(spark, tmp_path):
    (tmp_path / "segmentation.csv").write_text("kept")
    with pytest.raises(FileExistsError):
        Output.at(spark, str(tmp_path), "job")


def test_writer_refuses_to_overwrite_input_table(spark, tmp_path):
    writer = Output.at(spark, str(tmp_path / "with space"), "job")
    numbers_df = writer.write("numbers", spark.range(3))
    with pytest.raises(ValueError, match="read from it"):
        writer.write("numbers", numbers_df.where("id > 0"))
    assert numbers_df.count() == 3

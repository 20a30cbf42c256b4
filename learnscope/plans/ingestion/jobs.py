"""Jobs that load, export and correct the base tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

from learnscope.operators import deliveries, profiling, rfm, segments
from learnscope.operators.frames import (
    fingerprint,
    latest,
    full_join_all,
    union_by_name,
    ensure_parallelism,
)
from learnscope.operators.rfm import DEFAULT_AS_OF
from learnscope.plans.ingestion.buyer_ledger import BuyerLedger
from learnscope.plans.steps import write_rfm, write_segmentation, write_validation
from learnscope.session import run_in_parallel
from learnscope.sources.csv_files import read_csv
from learnscope.sources.output import Output
from learnscope.sources.schemas import PRICED_COURSES_SCHEMA, TABLE_SCHEMAS
from learnscope.sources.shop import Shop
from learnscope.sources.storage import exists, materialize, scratch_scope
from learnscope.task_sizes import bounded_tasks


def csv_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse untrusted CSV lines into typed tables, quarantining bad lines instead of failing.

    Writes ``tables/`` and the quarantine table, and returns each line's status and typed fields.
    """
    parsed_lines = deliveries.parse_lines(Shop(spark, data_dir).csv_lines)
    tables = {
        f"tables/{name}": deliveries.loaded_rows(parsed_lines, name)
        for name in TABLE_SCHEMAS
    }
    writer = Output.at(spark, out_dir, "csv_import")
    writer.write_all({**tables, "quarantine": deliveries.rejected_lines(parsed_lines)})
    return deliveries.line_report(parsed_lines)


def csv_bulk_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert a dump of one CSV file per table, of any size, into the Parquet base tables.

    ``out_dir`` can then be used as any job's ``data_dir``. A missing file or malformed record fails
    the load before any table is overwritten. Returns all loaded rows with their table name.
    """
    paths = {name: f"{data_dir}/{name}.csv" for name in TABLE_SCHEMAS}
    if missing_paths := [path for path in paths.values() if not exists(spark, path)]:
        raise FileNotFoundError(f"the dump lacks {', '.join(missing_paths)}")
    writer = Output.at(spark, out_dir, "csv_bulk_load")
    schemas = TABLE_SCHEMAS | {"courses": PRICED_COURSES_SCHEMA}
    optional_columns = set(PRICED_COURSES_SCHEMA.names) - set(
        TABLE_SCHEMAS["courses"].names
    )
    with scratch_scope(spark):
        read_tasks = (
            partial(read_csv, spark, paths[name], schemas[name], optional_columns)
            for name in TABLE_SCHEMAS
        )
        loaded_tables = writer.write_all(
            dict(zip(TABLE_SCHEMAS, run_in_parallel(spark, *read_tasks)))
        )
    return union_by_name(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in loaded_tables.items()
    )


def csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the base tables as CSV and verify the files against the source tables by checksum.

    The round trip is lossless except that empty strings are read back as null.
    """
    writer = Output.at(spark, out_dir, "csv_export").within("export")

    def export_table(name: str, df: DataFrame) -> DataFrame:
        string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
        expected_df = df.withColumns(
            {column: nullif(column, lit("")) for column in string_columns}
        )
        exported_df, expected_checksum = run_in_parallel(
            spark,
            lambda: writer.export(name, ensure_parallelism(df), quote_all=False),
            lambda: fingerprint(expected_df),
        )
        profile = materialize(profiling.profile_columns(exported_df))
        if profile.first().checksum != expected_checksum:
            raise RuntimeError(
                f"the CSV files of {name} in {writer.folder} differ from the table"
            )
        return profile.select(lit(name).alias("table_name"), "*").drop("checksum")

    shop = Shop(spark, data_dir)
    export_tasks = [partial(export_table, *table) for table in shop.tables().items()]
    # Each partition becomes one file, and on read-back a single task holds all its distinct values.
    with bounded_tasks(spark, max(map(shop.stored_bytes, TABLE_SCHEMAS)), growth=2):
        return union_by_name(run_in_parallel(spark, *export_tasks))


def csv_to_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the resumable end-to-end pipeline from raw CSV lines to exported segments.

    A rerun with the same ``out_dir`` skips stages already completed for the same input lines and
    as-of date. Returns the scores and segments as read back from the export.
    """
    raw_lines = Shop(spark, data_dir).csv_lines
    writer = Output.at(spark, out_dir, "csv_to_segments")
    loaded_shop = Shop(spark, writer.within("tables").folder)

    def load_tables() -> None:
        parsed_lines = deliveries.parse_lines(raw_lines)
        tables = {
            f"tables/{name}": deliveries.winners(parsed_lines, name).select(
                *schema.names
            )
            for name, schema in TABLE_SCHEMAS.items()
        }
        writer.write_all(
            {**tables, "quarantine": deliveries.rejected_lines(parsed_lines)}
        )

    def assign_segments() -> None:
        behavior_tables = segments.build_behavior_tables(
            loaded_shop.purchases, loaded_shop.assessments, loaded_shop.logins
        )
        write_segmentation(
            segments.join_features(writer.read("rfm_scores"), *behavior_tables), writer
        )

    def export_distribution() -> None:
        writer.export(
            "segment_distribution",
            segments.segment_distribution(writer.read("segmentation")),
        )

    input_checksum = fingerprint(raw_lines)
    writer.once("load", input_checksum, load_tables)
    writer.once(
        "validate",
        input_checksum,
        lambda: write_validation(loaded_shop.tables(), writer),
    )
    writer.once(
        "score",
        (input_checksum, as_of),
        lambda: write_rfm(loaded_shop.purchases, as_of, writer),
    )
    writer.once("segment", (input_checksum, as_of), assign_segments)
    writer.once("summarize", (input_checksum, as_of), export_distribution)
    export_schema = (
        writer.read("segmentation").select(*segments.SEGMENTATION_COLUMNS).schema
    )
    return writer.read_export("segmentation", export_schema).select(
        *rfm.RFM_COLUMNS, "segment"
    )


def delivery_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest delivered version of each row into the stored tables and return all changes.

    Merged tables are written to ``merged/`` and the inputs are not modified, so an interrupted
    merge is safe to rerun.
    """
    shop = Shop(spark, data_dir)
    writer = Output.at(spark, out_dir, "delivery_upsert")

    def upsert_table(
        parsed_lines: DataFrame, name: str, target_df: DataFrame
    ) -> DataFrame:
        updates_df = materialize(deliveries.winners(parsed_lines, name))
        tables = {
            f"merged/{name}": partial(deliveries.upsert, target_df, updates_df),
            f"changes/{name}": partial(deliveries.change_report, target_df, updates_df),
        }
        return writer.write_all(tables)[f"changes/{name}"].select(
            lit(name).alias("table_name"), "*"
        )

    with bounded_tasks(spark, shop.stored_bytes(*TABLE_SCHEMAS, "csv_lines")):
        parsed_lines = deliveries.parse_lines(shop.csv_lines)
        _, *change_reports = run_in_parallel(
            spark,
            lambda: writer.write("quarantine", deliveries.rejected_lines(parsed_lines)),
            *(
                partial(upsert_table, parsed_lines, *table)
                for table in shop.tables().items()
            ),
        )
    return union_by_name(change_reports)


def incremental_rfm_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Incrementally refresh RFM scores with new and corrected purchases from deliveries.

    Stored purchases are aggregated once. Deliveries are then applied in export date order,
    recomputing totals only for the affected buyers. A rerun with the same ``out_dir`` resumes from
    the first delivery that is new, incomplete or has additional lines.
    """
    shop = Shop(spark, data_dir)
    writer = Output.at(spark, out_dir, "incremental_rfm_refresh")
    ledger = BuyerLedger(writer, shop.purchases)

    def read_purchase_versions() -> DataFrame:
        parsed_lines = _parse_purchases(shop)
        valid_df = deliveries.loaded_rows(
            parsed_lines, "purchases", "export_date", "line_id"
        )
        updates_df = materialize(
            latest(valid_df, ["export_date", "purchase_id"], ["line_id"])
        )
        return materialize(deliveries.purchase_versions(shop.purchases, updates_df))

    with scratch_scope(spark):
        ledger.open()
        ledger.apply(_get_purchase_lines(shop), read_purchase_versions)
        return writer.write(
            "rfm_scores",
            rfm.drop_null_buyer(rfm.compute_rfm_scores(ledger.totals(), as_of)),
        )


def monthly_kpi_restatement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restate published monthly sales for a delivery, returning before and after values per month.

    Saves the original figures and overwrites only the stale month partitions of the published
    table. A month with no remaining purchases is published as zeros.
    """
    shop = Shop(spark, data_dir)
    writer = Output.at(spark, out_dir, "monthly_kpi_restatement")

    def publish_baseline() -> DataFrame:
        monthly_sales = writer.write(
            "monthly_sales_before", deliveries.monthly_sales(shop.purchases)
        )
        if not writer.has("monthly_sales"):
            writer.write("monthly_sales", monthly_sales, partition_by="month")
        return monthly_sales

    sales_before, updates_df = run_in_parallel(
        spark,
        publish_baseline,
        lambda: materialize(deliveries.winners(_parse_purchases(shop), "purchases")),
    )
    report = writer.write(
        "restatement",
        deliveries.restate_months(sales_before, shop.purchases, updates_df),
    )
    sales_after = report.selectExpr(
        "month", "purchases_after AS purchases", "revenue_after AS revenue"
    )
    published_sales = writer.read("monthly_sales", sales_after.schema)
    all_months = full_join_all(
        [sales_after, published_sales.select("month")], ["month"]
    ).fillna(0)
    changed_months = materialize(all_months.subtract(published_sales))
    writer.replace_partitions("monthly_sales", changed_months, "month")
    return report


def _get_purchase_lines(shop: Shop) -> DataFrame:
    return shop.csv_lines.where("table_name = 'purchases'")


def _parse_purchases(shop: Shop) -> DataFrame:
    return deliveries.parse_lines(_get_purchase_lines(shop))

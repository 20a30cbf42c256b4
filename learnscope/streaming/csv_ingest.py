"""Ingest delivered CSV lines into the typed tables and track row counts per file."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnscope.operators import deliveries
from learnscope.operators.frames import union_by_name
from learnscope.session import run_in_parallel
from learnscope.sources.output import Output
from learnscope.sources.schemas import TABLE_SCHEMAS
from learnscope.streaming.batch_table import BatchTable

_FILE_KEY = ["table_name", "file_name"]
_LINEAGE_COLUMNS = ["line_id", "file_name", "export_date"]
_STATUS_BY_COUNT_COLUMN = {
    "headers": "header",
    "loaded": "loaded",
    "bad_shape": "bad_shape",
    "bad_value": "bad_value",
    "no_id": "no_id",
}
_COUNT_COLUMNS = [*_STATUS_BY_COUNT_COLUMN, "distinct_ids"]


class CsvIngest:
    """Maintains the tables in ``tables/`` (readable by ``Shop``), the quarantine and ``file_tally``."""

    def __init__(self, out: Output) -> None:
        self._out = out
        key_schema = "table_name string, file_name string"
        counts_schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
        self._ids = BatchTable(
            out, "file_ids", f"{key_schema}, row_id string", _FILE_KEY
        )
        self._tally = BatchTable(
            out,
            "file_tally",
            f"{key_schema}, {counts_schema}",
            combine=_sum_counts_per_file,
        )

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of CSV lines."""
        parsed = deliveries.parse_lines(lines)
        outputs = {
            f"tables/{n}": deliveries.loaded_rows(parsed, n, *_LINEAGE_COLUMNS)
            for n in TABLE_SCHEMAS
        }
        outputs["quarantine"] = deliveries.rejected_lines(parsed)
        writes = (
            partial(self._out.write_batch, *table, batch_id)
            for table in outputs.items()
        )
        run_in_parallel(
            parsed.sparkSession, partial(self._count, parsed, batch_id), *writes
        )

    def current(self) -> DataFrame:
        """Return the per-file counts as of the latest batch."""
        return self._tally.current()

    def _count(self, parsed: DataFrame, batch_id: int) -> None:
        """Add the batch to the per-file counts. Only previously seen files have ids to look up."""
        ids = parsed.where("status = 'loaded'").select(*_FILE_KEY, "row_id")
        seen_ids = self._ids.earlier_rows_for(ids, batch_id)
        new_ids = self._ids.append(
            ids.distinct().join(seen_ids, ids.columns, "left_anti"), batch_id
        )
        status_flags = (
            f"int(status = '{status}') AS {name}"
            for name, status in _STATUS_BY_COUNT_COLUMN.items()
        )
        increments = [
            parsed.selectExpr(*_FILE_KEY, *status_flags),
            new_ids.selectExpr(*_FILE_KEY, "1 AS distinct_ids"),
        ]
        self._tally.append(
            _sum_counts_per_file(union_by_name(increments).fillna(0)), batch_id
        )
        self._out.write("file_tally", self._tally.current(batch_id))


def _sum_counts_per_file(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_FILE_KEY).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )

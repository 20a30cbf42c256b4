"""Incremental buyer totals, stored as a base snapshot plus one change table per delivery."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from learnscope.operators import deliveries
from learnscope.operators.frames import checksum, fingerprint, latest, union_by_name
from learnscope.operators.rfm import buyer_total_aggregates, aggregate_buyer_totals
from learnscope.sources.output import Output

_OPENING_TOTALS_TABLE = "totals/opening"


class BuyerLedger:
    """Maintains buyer totals for ``stored_purchases`` across a sequence of deliveries.

    Each ledger entry records the checksums of all its upstream inputs, so a later run can reuse
    entries up to the first delivery that is new, incomplete or modified.
    """

    def __init__(self, out: Output, stored_purchases: DataFrame) -> None:
        self._out = out
        self._stored = stored_purchases
        self._checksums: dict[str, int] = {}

    def open(self) -> None:
        """Write the base snapshot, unless an existing one matches the stored purchases' checksum."""
        if not self._out.has(
            _OPENING_TOTALS_TABLE
        ) or self._opening_checksum() != fingerprint(self._stored):
            aggregates = [
                *buyer_total_aggregates(),
                checksum(self._stored.columns).alias("checksum"),
            ]
            self._out.write(
                _OPENING_TOTALS_TABLE,
                self._stored.groupBy("customer_id").agg(*aggregates),
            )
        self._checksums["opening"] = self._opening_checksum()

    def apply(
        self, raw_lines: DataFrame, read_versions: Callable[[], DataFrame]
    ) -> None:
        """Apply each delivery in ``raw_lines``, oldest first.

        ``read_versions`` returns the ``deliveries.purchase_versions`` for those lines and is called
        only if a delivery still needs applying. Collects one row per export date to the driver.
        """
        get_versions = cache(read_versions)

        def apply_delivery(export_date: date) -> None:
            self._out.write(
                f"totals/{export_date}",
                deliveries.retotal_touched_buyers(get_versions(), export_date),
            )

        delivery_checksums = raw_lines.groupBy("export_date").agg(
            checksum(["line_id", "line_no", "line_text"])
        )
        for export_date, delivery_checksum in sorted(delivery_checksums.collect()):
            self._checksums[str(export_date)] = int(delivery_checksum)
            self._out.once(
                str(export_date), self._checksums, partial(apply_delivery, export_date)
            )

    def totals(self) -> DataFrame:
        """Return buyer totals as of the last delivery, in the ``aggregate_buyer_totals`` schema."""
        schema = aggregate_buyer_totals(self._stored).schema
        entries = union_by_name(
            self._out.read(f"totals/{name}", schema).withColumn("entry", lit(index))
            for index, name in enumerate(self._checksums)
        )
        latest_totals = latest(entries, ["customer_id"], ["entry"]).drop("entry")
        return latest_totals.where("total_purchases > 0")

    def _opening_checksum(self) -> int:
        return int(
            self._out.read(_OPENING_TOTALS_TABLE).agg(F.sum("checksum")).first()[0] or 0
        )

"""Batch versions and daily totals that take small loads without rewriting anything.

Every load appends two small tables: the batch versions that are new, and by
how much they change the machine-days they belong to (or belonged to before).
Reading adds the pieces up.  Now and then pieces are merged into larger ones, so
that their number grows with the logarithm of the loads.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.functions import machine_number
from cashcast.operators.batches import BATCH_COLUMNS, current_batches
from cashcast.operators.daily import CHANGE_SUMS, signed_sums, totals_of_sums
from cashcast.sources import sinks

PANEL_COLUMNS = ["atm_number", "date", "batches", "cash_out", "transactions"]
BATCH_SCHEMA = "batch_id bigint, date date, atm_id string, amount double, number_of_trxs bigint, loaded_at timestamp_ntz"
_VERSION = "date: date, atm_id: string, amount: double, number_of_trxs: bigint, loaded_at: timestamp_ntz"
_SCHEMAS = {
    "batches": f"{BATCH_SCHEMA}, replaced struct<{_VERSION}>",
    "days": "atm_number bigint, date date, batches bigint, cash double, amounts bigint, trxs bigint, counts bigint",
}
# Pieces of equal size that are merged into one.
MERGE_WIDTH = 10
# Earlier versions are looked for only in these ranges of ids, as long as a load touches few of them.
ID_RANGE = 100_000
MAX_RANGES = 200


def _piece(first: int, last: int) -> str:
    return f"{first:08d}-{last:08d}"


@dataclass
class CashLedger:
    """The stored loads of one transaction feed below ``path``.

    A load has a number and counts once both of its tables are complete.
    Repeating a number that counts changes nothing; one that was stopped on the
    way is written anew.  Pieces that a merge replaced stay for running readers.
    Without ``daily``, only batch versions are kept.
    """

    spark: SparkSession
    path: str
    daily: bool = True

    def _pieces(self) -> list[tuple[int, int]]:
        """First and last load of the finished pieces that hold every load once; the longest are preferred."""
        names = sinks.finished_tables(self.spark, f"{self.path}/{'days' if self.daily else 'batches'}")
        spans = sorted((tuple(map(int, name.split("-"))) for name in names), key=lambda span: (span[0], -span[1]))
        chosen: list[tuple[int, int]] = []
        for span in spans:
            if not chosen or span[0] > chosen[-1][1]:
                chosen.append(span)
        return chosen

    def _read(self, table: str, pieces: list[tuple[int, int]]) -> DataFrame:
        if not pieces:
            return self.spark.createDataFrame([], _SCHEMAS[table])
        return self.spark.read.schema(_SCHEMAS[table]).parquet(*[f"{self.path}/{table}/{_piece(*span)}" for span in pieces])

    def _write(self, table: str, span: tuple[int, int], rows: DataFrame, key: str) -> None:
        # Sorted files let a later lookup skip what lies outside its keys.
        rows.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite").parquet(f"{self.path}/{table}/{_piece(*span)}")

    def apply(self, loads: DataFrame, number: int | None = None) -> int:
        """Add transaction loads; returns their number, by default the next one.

        Of each batch the load with the greatest ``loaded_at`` counts, whichever
        order loads arrive in.
        """
        pieces = self._pieces()
        following = pieces[-1][1] + 1 if pieces else 0
        number = following if number is None else number
        if number < following:
            return number
        span = (number, number)
        self._write("batches", span, self._new_versions(loads, pieces), "batch_id")
        if self.daily:
            self._write("days", span, self._day_changes(self._read("batches", [span]), loads), "date")
        width = MERGE_WIDTH
        while (number + 1) % width == 0:
            self.merge(number + 1 - width, number)
            width *= MERGE_WIDTH
        return number

    def _new_versions(self, loads: DataFrame, pieces: list[tuple[int, int]]) -> DataFrame:
        """Versions later than all stored ones of their batch, each with the one it replaces."""
        incoming = current_batches(loads)
        if not pieces:
            return incoming.withColumn("replaced", F.lit(None).cast(f"struct<{_VERSION}>"))
        stored = self._read("batches", pieces)
        touched = incoming.where("batch_id IS NOT NULL").select(F.expr(f"batch_id div {ID_RANGE}").alias("r")).distinct().limit(MAX_RANGES + 1).collect()
        if len(touched) <= MAX_RANGES:
            # Division rounds towards zero, so negative ids lie one range lower.
            bounds: list[list[int]] = []
            for r in sorted(r for (r,) in touched):
                if bounds and r - (r <= 0) <= bounds[-1][1]:
                    bounds[-1][1] = r + 1
                else:
                    bounds.append([r - (r <= 0), r + 1])
            near = [F.col("batch_id").between(low * ID_RANGE, high * ID_RANGE) for low, high in bounds]
            stored = stored.where(reduce(or_, near, F.lit(False)))
        payload = [c for c in BATCH_COLUMNS if c != "batch_id"]
        held = current_batches(stored.join(incoming.select("batch_id"), "batch_id", "left_semi"))
        held = held.select("batch_id", F.struct(*payload).alias("replaced"))
        joined = incoming.join(held, "batch_id", "left")
        return joined.where(F.col("replaced").isNull() | (F.col("loaded_at") > F.col("replaced.loaded_at")))

    def _day_changes(self, versions: DataFrame, loads: DataFrame) -> DataFrame:
        """What new versions add to machine-days and take from them; days of loads without effect appear with zeros."""
        fields = ["date", "atm_id", "amount", "number_of_trxs"]
        came = versions.select(*fields, F.lit(1).alias("sign"))
        left = versions.where("replaced IS NOT NULL").select(*[F.col(f"replaced.{c}").alias(c) for c in fields], F.lit(-1).alias("sign"))
        named = loads.select(*fields, F.lit(0).alias("sign"))
        moves = came.unionByName(left).unionByName(named).withColumn("atm_number", machine_number("atm_id"))
        return moves.where("atm_number IS NOT NULL AND date IS NOT NULL").groupBy("atm_number", "date").agg(*signed_sums())

    def merge(self, first: int, last: int) -> None:
        """Merge the pieces of loads ``first`` to ``last`` into one."""
        pieces = [span for span in self._pieces() if first <= span[0] and span[1] <= last]
        if len(pieces) < 2:
            return
        batches = current_batches(self._read("batches", pieces)).withColumn("replaced", F.lit(None).cast(f"struct<{_VERSION}>"))
        self._write("batches", (first, last), batches, "batch_id")
        if self.daily:
            self._write("days", (first, last), self._summed_days(pieces), "date")

    def _summed_days(self, pieces: list[tuple[int, int]]) -> DataFrame:
        return self._read("days", pieces).groupBy("atm_number", "date").agg(*[F.sum(c).alias(c) for c in CHANGE_SUMS])

    def batches(self) -> DataFrame:
        """The current version of every batch."""
        return current_batches(self._read("batches", self._pieces()))

    def panel(self) -> DataFrame:
        """Daily totals of the current batches; a machine-day whose batches all left has no row."""
        return self._summed_days(self._pieces()).where("batches > 0").select("atm_number", "date", *totals_of_sums())

    def touched_days(self, number: int) -> DataFrame:
        """Machine-days ``(atm_number, date)`` that a load's rows, or versions they replaced, belong to."""
        return self._read("days", [(number, number)]).select("atm_number", "date")

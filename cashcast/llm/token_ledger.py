"""Token totals per source, language and tokenizer version, kept current by signed changes.

A ledger is a folder with two tables, both divided by batch.  ``versions``
holds the count of each document as of the batch that changed it; ``totals``
holds what the batch adds to and takes from each total.  A batch depends only
on earlier ones and replaces its own files, so repeating it changes nothing,
whether it had finished or not.
"""

import base64
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcast.llm.workspace import Workspace
from cashcast.sources.sinks import table_exists

#: How the byte-pair vocabularies expect text to be split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]
_VERSION = "doc_id long, source string, lang string, tokenizer string, text_hash long, tokens long, present boolean"
_TOTAL = "source string, lang string, tokenizer string, documents long, tokens long"


def rank_file_counter(path: str) -> Callable[[], Callable[[str], int]]:
    """A function that each task calls once to get its token counter for the rank file at ``path``."""
    with open(path, "rb") as f:
        ranks = f.read()

    def build() -> Callable[[str], int]:
        table = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        return lambda text: len(encoding.encode_ordinary(text))

    return build


def _counted(docs: DataFrame, tokenizer: str, counter: Callable[[], Callable[[str], int]]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter()
        for batch in batches:
            tokens = pa.array([count(t.as_py()) if t.is_valid else 0 for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "source", "lang", "text_hash"]).columns, tokens], ["doc_id", "source", "lang", "text_hash", "tokens"])

    rows = docs.select("doc_id", "source", "lang", "text_hash", "text").mapInArrow(run, "doc_id long, source string, lang string, text_hash long, tokens long")
    # Of rows that repeat an id, the greatest one counts.
    latest = rows.groupBy("doc_id").agg(F.max(F.struct("text_hash", "tokens", "source", "lang")).alias("v"))
    return latest.select("doc_id", "v.source", "v.lang", F.lit(tokenizer).alias("tokenizer"), "v.text_hash", "v.tokens", F.lit(True).alias("present"))


class TokenLedger:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, table: str, schema: str) -> DataFrame:
        if not table_exists(self.spark, f"{self.path}/{table}"):
            return self.spark.createDataFrame([], f"{schema}, batch long")
        return self.spark.read.schema(f"{schema}, batch long").parquet(f"{self.path}/{table}")

    def _before(self, batch: int, tokenizer: str) -> DataFrame:
        """Each document's latest version in earlier batches, deleted ones left out."""
        versions = self._read("versions", _VERSION).where((F.col("batch") < batch) & (F.col("tokenizer") == tokenizer))
        latest = versions.groupBy("doc_id").agg(F.max_by(F.struct("source", "lang", "tokenizer", "text_hash", "tokens", "present"), "batch").alias("v"))
        return latest.select("doc_id", "v.*").where("present")

    def commit(self, batch: int, docs: DataFrame, tokenizer: str, counter: Callable[[], Callable[[str], int]], deleted: DataFrame | None = None) -> None:
        """Insert or revise ``docs(doc_id, text, source, lang)`` and delete the ids in ``deleted(doc_id)``.

        Batches are numbered upwards.  Null texts count no tokens; null
        sources and languages have totals of their own; null ids are left out.
        An id that is both given and deleted stays.  Deleting an unknown id
        does nothing.
        """
        docs = docs.where("doc_id IS NOT NULL").select(
            F.col("doc_id").cast("long").alias("doc_id"), *(F.col(c).cast("string").alias(c) for c in ("text", "source", "lang")),
            F.xxhash64("text").alias("text_hash"),
        )
        new = _counted(docs, tokenizer, counter)
        before = self._before(batch, tokenizer)
        if deleted is not None:
            gone = before.join(deleted.select("doc_id").distinct(), "doc_id", "left_semi").join(docs.select("doc_id"), "doc_id", "left_anti")
            new = new.unionByName(gone.withColumn("present", F.lit(False)))
        folder = f"{self.path}/versions/batch={batch}"
        new.write.mode("overwrite").parquet(folder)
        new = self.spark.read.schema(_VERSION).parquet(folder)
        signed = new.where("present").withColumn("sign", F.lit(1)).unionByName(
            before.join(new.select("doc_id"), "doc_id", "left_semi").withColumn("sign", F.lit(-1))
        )
        change = signed.groupBy(*KEYS).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
        change.where("documents <> 0 OR tokens <> 0").coalesce(1).write.mode("overwrite").parquet(f"{self.path}/totals/batch={batch}")

    def follow(self, batch: int, docs: DataFrame, tokenizer: str, counter: Callable[[], Callable[[str], int]]) -> None:
        """Commit the difference between the ledger and ``docs``, the documents as they now are.

        Only texts that are new or changed are counted again.
        """
        before = self._before(batch, tokenizer).select("doc_id", "text_hash", F.col("source").alias("s"), F.col("lang").alias("l"))
        if before.isEmpty():
            return self.commit(batch, docs, tokenizer, counter)
        now = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("h"), "source", "lang")
        same = F.col("h").eqNullSafe(F.col("text_hash")) & F.col("source").eqNullSafe(F.col("s")) & F.col("lang").eqNullSafe(F.col("l"))
        changed = now.join(before, "doc_id", "left").where(~same).select("doc_id").distinct()
        gone = before.join(now, "doc_id", "left_anti").select("doc_id")
        return self.commit(batch, docs.join(changed, "doc_id", "left_semi"), tokenizer, counter, gone)

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer version."""
        sums = self._read("totals", _TOTAL).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents <> 0")


def document_token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token totals of the ``documents`` table, through a new ledger."""
    name = "byte_bpe_50k"
    counter = rank_file_counter(os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"))
    ledger = TokenLedger(spark, Workspace(spark, "token-ledger").root)
    ledger.follow(1, spark.read.parquet(f"{source_dir}/documents.parquet"), name, counter)
    return ledger.totals()

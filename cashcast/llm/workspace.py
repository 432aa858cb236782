"""Tables that one run of an operator writes to cut its plan into steps."""

from pyspark.sql import DataFrame, SparkSession

from cashcast.sources.sinks import remove_own_folder, run_id, shared_root


class Workspace:
    """A folder of step tables below the cluster's shared checkpoint folder.

    A step that is written can be read again after an executor is lost, and
    later steps do not repeat its work.  ``drop`` removes a table of this run
    that no later step reads; ``finish`` stores a result and removes the rest.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{shared_root(spark).rstrip('/')}/cashcast-steps/{purpose}-{run_id()}"
        self._tables: dict[str, str] = {}
        self._written = 0

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a new table and return the stored rows; an earlier table ``name`` goes."""
        self._written += 1
        path = f"{self.root}/{self._written:03d}-{name}"
        df.write.parquet(path)
        self.drop(name)
        self._tables[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self._tables:
                remove_own_folder(self.spark, self._tables.pop(name))

    def finish(self, df: DataFrame) -> DataFrame:
        out = self.save(df, "result")
        self.drop(*[name for name in self._tables if name != "result"])
        return out

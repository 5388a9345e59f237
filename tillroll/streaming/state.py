"""Tables that a stream writes one batch at a time.

Batch n of a stream writes its rows to `<path>/batch=<n>`.  A batch that runs again after
a failure finds its rows committed and leaves them, so what a stream publishes from
foreachBatch stays exact.  Running state itself (latest values, sums, known keys) lives in
Spark's own state store and its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        """Committed batch ids, ascending."""
        fs, p, jvm = _fs(self.spark, self.path)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("batch="):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                    out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def version_path(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id:012d}"

    def read_before(self, batch_id: int) -> DataFrame | None:
        older = [v for v in self.versions() if v < batch_id]
        return self.spark.read.parquet(self.version_path(older[-1])) if older else None

    def latest(self) -> DataFrame | None:
        v = self.versions()
        return self.spark.read.parquet(self.version_path(v[-1])) if v else None

    def every_batch(self) -> DataFrame | None:
        """The rows of all batches, with `batch`."""
        paths = [self.version_path(v) for v in self.versions()]
        return self.spark.read.option("basePath", self.path).parquet(*paths) if paths else None

    def committed(self, batch_id: int) -> bool:
        return batch_id in self.versions()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write version `batch_id`; a version already committed is kept as it is.

        A re-run batch computes the same version from the same input, so a
        committed one is not written again.  Only the partial files of this
        table's own interrupted attempt at the version are replaced.
        """
        if self.committed(batch_id):
            return
        df.write.mode("overwrite").parquet(self.version_path(batch_id))

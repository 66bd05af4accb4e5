"""Session helpers: where jobs may write their own intermediate tables."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Sinks, stream checkpoints and lineage cuts go there, never to a
    machine-local temporary folder, so that a lost executor or a restarted
    driver still finds them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        # A single-machine session has no cluster to share with; a private
        # folder of this process serves.
        root = tempfile.mkdtemp(prefix="nestframe-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor "
            "and the driver can reach (for example an object-store prefix)"
        )
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared work root for one run of ``name``."""
    return f"{shared_work_root(spark)}/nestframe/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared work root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_work_root(spark)}/nestframe/checkpoints")


class Steps:
    """Written intermediate tables of one iterative job, below the shared work root.

    A written table cuts the plan and its size estimates, which repeated joins
    of checkpointed frames would multiply round after round. Writing a table
    again replaces it: the version before, which only the new one was computed
    from, is removed.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.folder = fresh_work_dir(spark, name)
        self.versions: dict[str, int] = {}

    def write(self, frame: DataFrame, name: str) -> DataFrame:
        """``frame`` as read back from its written form."""
        version = self.versions.get(name, 0) + 1
        frame.write.parquet(f"{self.folder}/{name}-{version}")
        if version > 1:
            self._remove(f"{self.folder}/{name}-{version - 1}")
        self.versions[name] = version
        return self.spark.read.schema(frame.schema).parquet(f"{self.folder}/{name}-{version}")

    def _remove(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

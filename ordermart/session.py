"""Session-level helpers: the shared work folder and run timestamps."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local-mode session without one gets a fresh local folder; on a
    cluster an unset setting is an error, since a machine-local folder is not
    visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("Set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="ordermart-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def utc(ts: str | dt.datetime | None) -> dt.datetime:
    """A run timestamp as a naive UTC datetime (the session time zone is UTC)."""
    if ts is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


_made: ContextVar[list[str] | None] = ContextVar("tables made within work_tables", default=None)


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[None]:
    """Tables that ``materialize`` writes to the checkpoint folder inside this block are deleted when it ends.

    For work whose result is stored elsewhere by then: a committed load, a written stage.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        for name in made:
            path = jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(conf).delete(path, True)


class Materialized:
    """A DataFrame written once below the checkpoint root and read back, with its row count."""

    def __init__(self, df, rows: int, metrics: dict | None = None, path: str | None = None):
        self.df = df
        self.rows = rows
        self.path = path
        self.metrics = metrics or {}


def materialize(df, name: str = "stage", path: str | None = None, options: dict | None = None, **metrics) -> Materialized:
    """Write ``df`` to a new table in the shared checkpoint folder (or at ``path``) and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan
    once (an eager ``checkpoint()`` runs it a second time to write the files),
    and it counts the rows -- plus any further aggregate ``metrics`` given as
    named columns -- during the same write.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    spark = df.sparkSession
    if path is None:
        path = work_dir(spark, f"tables/{name}")
        if _made.get() is not None:
            _made.get().append(path)
    obs = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
    aggs = [F.count(F.lit(1)).alias("rows")] + [c.alias(k) for k, c in metrics.items()]
    df.observe(obs, *aggs).write.options(**options or {}).parquet(path)
    got = obs.get
    return Materialized(spark.read.schema(df.schema).parquet(path), int(got["rows"]), {k: got[k] for k in metrics}, path)


def cut(df, name: str = "stage"):
    """``materialize(df).df``: the same rows as a plain scan of a written table."""
    return materialize(df, name).df

"""A warehouse of Parquet tables with an append-only commit log.

Every table is a list of immutable Parquet folders, each a ``load=...`` partition
below ``<root>/<table>``.  A *replace* commit makes a
folder the table's new base; an *append* commit adds a folder to it, and a
*remove* commit takes one away.  A write
becomes visible only when its commit row lands in ``<root>/_commits``, so a job
stopped mid-write leaves nothing half-visible, and plans built before a write
keep reading the versions they were built on.  This is how dimensions are
rewritten while being read and how facts are appended without transactions.

A table can also be based on an existing Parquet folder (the warehouse as
already loaded) without copying it.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart import schemas
from ordermart.schemas import TableSpec
from ordermart.session import Materialized, materialize

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("batch", T.StringType()),
    ]
)

QUARANTINE = TableSpec(
    "Quarantine",
    (
        schemas.Column("RunID", schemas.L),
        schemas.Column("source", schemas.S),
        schemas.Column("key", schemas.S),
        schemas.Column("reason", schemas.S),
        schemas.Column("files", schemas.L),
    ),
)

STAGING_PREFIX = "stg_"

# Loads look up a batch's keys among all loaded rows. These let the scan skip row groups without any of them.
BLOOM_FILTERS = {
    table: {f"parquet.bloom.filter.enabled#{key}": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
    for table, key in (("Order", "ExternalOrderNo"), ("OrderLine", "OrderID"))
}


def table_spec(name: str) -> TableSpec:
    if name in schemas.WAREHOUSE:
        return schemas.WAREHOUSE[name]
    for spec in (QUARANTINE, schemas.ETL_RUN_CHANGE, schemas.WAITING_LINE, schemas.MONTHLY_SALES):
        if name == spec.name:
            return spec
    if name.startswith(STAGING_PREFIX):
        return schemas.STAGING[name[len(STAGING_PREFIX):]]
    raise KeyError(name)


def part_of(key: str, n: int) -> Column:
    """Which of ``n`` parts a row belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def conform_to(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df``'s columns of the spec, in spec order and type."""
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])


class Warehouse:
    """Customer, Product, Order, OrderLine, the run events, staging and quarantine."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        """A warehouse at ``root``; ``new`` says the folder is fresh, so there is no log to read."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.commit_path = f"{self.root}/_commits"
        self._log: list | None = [] if new else None

    # -- commit log -------------------------------------------------------
    def _commits(self) -> list:
        """The commit log, read once per object; a warehouse has one writer at a time."""
        if self._log is None:
            log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commit_path).collect() if self.has_files("_commits") else []
            self._log = sorted(log, key=lambda r: r.seq)
        return self._log

    def has_files(self, name: str) -> bool:
        """Whether the folder ``name`` of the warehouse exists."""
        try:
            self.spark.read.format("binaryFile").load(f"{self.root}/{name}")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True

    def refresh(self) -> None:
        """Forget the cached commit log (after another writer committed)."""
        self._log = None

    def _commit(self, table: str, mode: str, path: str) -> None:
        self._commit_many([(table, mode, path)])

    def _commit_many(self, entries: list[tuple[str, str, str]], batch: str | None = None) -> None:
        """Append commit rows in one small file: all of them become visible together."""
        seq = max((r.seq for r in self._commits()), default=0)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [Row(table=t, seq=seq + i + 1, mode=m, path=p, committed_at=now, batch=batch) for i, (t, m, p) in enumerate(entries)]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.commit_path)
        self._log = self._commits() + rows

    def paths(self, table: str) -> list[str]:
        """The folders currently making up ``table``, base first."""
        out: list[str] = []
        for r in self._commits():
            if r.table != table:
                continue
            if r.mode == "replace":
                out = [r.path] if r.path else []
            elif r.mode == "remove":
                out.remove(r.path)
            else:
                out.append(r.path)
        return out

    def exists(self, table: str) -> bool:
        return any(r.table == table for r in self._commits())

    # -- reading and writing ---------------------------------------------
    def read(self, table: str) -> DataFrame:
        spec = table_spec(table)
        paths = self.paths(table)
        if not paths:
            return self._no_rows(spec)
        # The base folder may come from elsewhere (a loaded table); every
        # appended folder was written here with the spec's types, so all of them
        # are read by one scan, however many loads have appended to the table.
        out = conform_to(self.spark.read.parquet(paths[0]), spec)
        if len(paths) > 1:
            out = out.unionByName(conform_to(self.spark.read.schema(spec.schema).parquet(*paths[1:]), spec))
        return out

    def _no_rows(self, spec: TableSpec) -> DataFrame:
        """An empty table that Spark knows to be empty when it plans, so that a first load is not compared with nothing."""
        return self.spark.createDataFrame([], spec.schema).limit(0)

    def _write(self, table: str, df: DataFrame, mode: str) -> str:
        path = self.stage(table, df)
        self._commit(table, mode, path)
        return path

    def stage(self, table: str, df: DataFrame) -> str:
        """Write ``df`` to a new folder of ``table`` without committing it; returns the folder."""
        return self.stage_rows(table, df).path

    def stage_rows(self, table: str, df: DataFrame) -> Materialized:
        """``stage``, with the written rows to read on from and their number."""
        path = f"{self.root}/{table}/load=l{uuid.uuid4().hex}"
        return materialize(conform_to(df, table_spec(table)), table, path, BLOOM_FILTERS.get(table))

    # -- tables kept in parts by key ---------------------------------------
    def parts(self, table: str) -> tuple[int, dict[int, str]]:
        """How many parts the rows are dealt to by the digest of their key, and the folder of each part with rows.

        (0, {}) if the table is not kept in parts.
        """
        found = [re.search(r"-(\d+)of(\d+)$", path) for path in self.paths(table)]
        if not found or not all(found):
            return 0, {}
        return int(found[0][2]), {int(x[1]): x.string for x in found}

    def stage_parts(self, table: str, df: DataFrame, n: int) -> tuple[Materialized, dict[int, str]]:
        """Write ``df`` as one folder for each of ``n`` parts that has rows; returns the rows and the folders."""
        name, key = f"l{uuid.uuid4().hex}", table_spec(table).names[1]
        part = part_of(key, n)
        dealt = conform_to(df, table_spec(table)).withColumn("load", F.concat(F.lit(f"{name}-"), part.cast("string"), F.lit(f"of{n}")))
        seen = Observation(f"{table}-{name}")
        dealt = dealt.observe(seen, F.count(F.lit(1)).alias("rows"), F.collect_set(part).alias("parts"))
        dealt.write.mode("append").partitionBy("load").parquet(f"{self.root}/{table}")
        folders = {k: f"{self.root}/{table}/load={name}-{k}of{n}" for k in sorted(seen.get["parts"])}
        rows = self.spark.read.schema(table_spec(table).schema).parquet(*folders.values()) if folders else df.limit(0)
        return Materialized(rows, int(seen.get["rows"])), folders

    def read_parts(self, table: str, numbers: list[int]) -> DataFrame:
        """The rows of some parts only."""
        folders = [path for k, path in self.parts(table)[1].items() if k in numbers]
        schema = table_spec(table).schema
        return self.spark.read.schema(schema).parquet(*folders) if folders else self._no_rows(table_spec(table))

    def commit(self, entries: list[tuple[str, str, str]], batch: str | None = None) -> None:
        """Make staged folders visible together: ``(table, "replace" | "append" | "remove", folder)``.

        ``batch`` names the micro-batch they hold, so that its replay can be told by ``has_batch``.
        """
        self._commit_many(entries, batch)

    def has_batch(self, batch: str) -> bool:
        return any(r.batch == batch for r in self._commits())

    def replace(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as the table's new content (a fresh folder), then commit."""
        return self._write(table, df, "replace")

    def append(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as a new folder of the table, then commit."""
        return self._write(table, df, "append")

    def base_on(self, table: str, path: str) -> None:
        """Make an existing Parquet folder the table's content, without copying."""
        self._commit(table, "replace", path)

    def base_on_many(self, tables: dict[str, str]) -> None:
        """Base several tables on existing Parquet folders in one commit."""
        self._commit_many([(t, "replace", p) for t, p in tables.items()])

    def init(self) -> None:
        """Create every warehouse table that is absent, as an empty table.

        An empty table is a commit with no folder.  Existing tables and their
        data are left alone.
        """
        missing = [n for n in list(schemas.WAREHOUSE) + [QUARANTINE.name] if not self.exists(n)]
        if missing:
            self._commit_many([(n, "replace", "") for n in missing])

    # -- convenience ------------------------------------------------------
    def max_id(self, table: str, column: str) -> int:
        value = self.read(table).agg(F.max(column)).first()[0]
        return int(value or 0)

    def next_run_id(self) -> int:
        return self.max_id("RunEvent", "RunID") + 1

"""Writing node and warehouse tables: defaults, insert-or-ignore, node and table replacement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nodestar import schemas
from nodestar.sources.snapshots import SnapshotStore, new_run_id


def conform_with_defaults(batch: DataFrame, schema: T.StructType,
                          defaults: dict[str, object]) -> DataFrame:
    """Columns of ``schema`` in order; a column the batch lacks gets its declared default.

    Explicit nulls in a column the batch has are kept: defaults apply to
    omitted columns only.
    """
    cols = []
    for f in schema.fields:
        if f.name in batch.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return batch.select(*cols)


def append_batches(spark: SparkSession, batches: list[DataFrame], table: str, path: str) -> DataFrame:
    """Append batches to a node table, filling omitted columns with defaults; read back."""
    schema = schemas.NODE_TABLES[table]
    defaults = schemas.NODE_DEFAULTS.get(table, {})
    for batch in batches:
        conform_with_defaults(batch, schema, defaults).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def new_rows(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """One row of ``batch`` for each of its keys that ``target`` does not hold.

    Of several batch rows with one key, the smallest is taken.
    """
    rest = [c for c in target.columns if c not in keys]
    one_each = batch.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row"))
    return one_each.join(target.select(*keys), keys, "left_anti").select(*keys, "_row.*").select(
        *target.columns)


def insert_ignore(spark: SparkSession, path: str, batch: DataFrame, table: str) -> DataFrame:
    """Append the rows of ``batch`` with new keys to the node table at ``path``; read it back.

    Stored rows are not rewritten, and a repeated call adds nothing.
    """
    reader = spark.read.schema(schemas.NODE_TABLES[table])
    new_rows(reader.parquet(path), batch, ["source_node", schemas.NODE_KEYS[table]]).write.mode(
        "append").parquet(path)
    return reader.parquet(path)


class NodeTableVersions:
    """A node table whose nodes are replaced one at a time, without deleting files.

    Every write lands in a new version folder; a small log records which
    version holds each node's current rows. Readers combine, per node, its
    newest version, so replacing one node never touches (or rewrites) the
    others, and a failed write is never visible. Rows are stored as they come: a folder
    for each node would need them sorted by node first.
    """

    LOG = T.StructType([T.StructField("source_node", T.StringType()),
                        T.StructField("version", T.StringType()),
                        T.StructField("written_at", T.TimestampType())])

    def __init__(self, spark: SparkSession, path: str, table: str):
        self.spark, self.path, self.table = spark, path.rstrip("/"), table
        self.schema = schemas.NODE_TABLES[table]

    def _version_path(self, version: str) -> str:
        return f"{self.path}/versions/{version}"

    def write(self, rows: DataFrame, nodes: list[str]) -> str:
        """Make ``rows`` the current content of ``nodes``; returns the new version."""
        version = new_run_id()
        rows.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(self._version_path(version))
        now = dt.datetime.now(dt.timezone.utc)
        log = self.spark.createDataFrame([(n, version, now) for n in nodes], self.LOG)
        log.coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return version

    def write_all(self, rows: DataFrame) -> str:
        """Initial content: every node present in ``rows``."""
        nodes = [r.source_node for r in rows.select("source_node").distinct().collect()]
        return self.write(rows, nodes)

    def read(self) -> DataFrame:
        """Current rows: for each node, its rows in the node's newest version.

        The log has one row per node write, so it is collected (its size is
        bounded by nodes times writes, not by data).
        """
        log = self.spark.read.schema(self.LOG).parquet(f"{self.path}/log")
        latest = {}
        for r in log.orderBy("written_at", "version").collect():
            latest[r.source_node] = r.version
        by_version: dict[str, list[str]] = {}
        for node, version in latest.items():
            by_version.setdefault(version, []).append(node)
        frames = [self.spark.read.schema(self.schema).parquet(self._version_path(v))
                  .select(*self.schema.fieldNames())
                  .where(F.col("source_node").isin(nodes)) for v, nodes in sorted(by_version.items())]
        if not frames:
            return self.spark.createDataFrame([], self.schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


def replace_node(spark: SparkSession, path: str, node: str, new_rows: DataFrame,
                 table: str) -> DataFrame:
    """Replace one node's rows of a versioned node table; others stay as they are."""
    versions = NodeTableVersions(spark, path, table)
    versions.write(new_rows.where(F.col("source_node") == F.lit(node)), [node])
    return versions.read()


def replace_table(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType,
                  name: str = "table") -> DataFrame:
    """Replace a table's whole visible content with ``df``; returns it read back.

    The new content is written as a new published snapshot; readers see
    exactly the new rows, and nothing is deleted.
    """
    snaps = SnapshotStore(spark, path)
    run_id = new_run_id()
    snaps.write_table(df.select(*schema.fieldNames()), run_id, name)
    snaps.publish(run_id)
    return spark.read.schema(schema).parquet(snaps.run_path(snaps.latest_run(), name))


def bootstrap_tables(spark: SparkSession, root: str,
                     tables: dict[str, T.StructType] | None = None) -> dict[str, DataFrame]:
    """Create every missing table under ``root`` as an empty typed table; keep existing ones.

    Returns each table read with its declared schema. Existing data is never
    touched (``ignore`` mode writes only where nothing exists).
    """
    tables = tables or dict(schemas.NODE_TABLES)
    out = {}
    for name, schema in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        out[name] = spark.read.schema(schema).parquet(path)
    return out

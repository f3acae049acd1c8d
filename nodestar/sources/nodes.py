"""Reading node tables: one node, one named node, or all registered nodes.

Two storage layouts are supported:

* ``"table"``: one dataset per table holding every node, with a ``source_node``
  column (a single file, a folder, or a folder partitioned by ``source_node``).
  A node is a value of ``source_node``; routing a query to one node is a
  filter that Catalyst pushes into the scan.
* ``"node"``: one folder per node, ``{root}/{node}/{table}.parquet``, without
  a ``source_node`` column, as when each branch exports its own files. Rows
  are tagged with the node name and the per-node scans are unioned by name.

The registry (``node_registry``: ``node_ord``, ``source_node``) lists the
configured nodes; its order fixes result order and surrogate keys.
"""

from __future__ import annotations

import logging
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nodestar import schemas
from nodestar.session import is_missing_path

log = logging.getLogger(__name__)

# Which file a row was read from, and that file's last change.
FILE_COLUMNS = {"_file": "_metadata.file_path", "_changed": "_metadata.file_modification_time"}


class NodeNotFound(LookupError):
    """A node name that is not in the registry."""

    def __init__(self, node: str):
        super().__init__(f"node not found: {node!r}")
        self.node = node


class NodeUnreadable(RuntimeError):
    """A registered node whose table could not be read."""

    def __init__(self, node: str, table: str, cause: Exception | None = None):
        super().__init__(f"node {node!r} table {table!r} is unreadable: {cause}")
        self.node, self.table = node, table


@dataclass
class TolerantScan:
    """Result of reading one table from every node that could be read."""

    frame: DataFrame
    skipped: list[str] = field(default_factory=list)


@dataclass
class NodeStore:
    """Node tables of a set of branch databases, read with declared schemas.

    A ``tolerant`` store leaves nodes with damaged files out of reports over all nodes, at
    the price of opening every file once more; otherwise such a report fails.
    """

    spark: SparkSession
    root: str
    layout: str = "table"
    fmt: str = "parquet"
    registry_path: str | None = None
    tolerant: bool = False

    # -- locations -------------------------------------------------------
    def _table_path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.{self.fmt}"

    def _node_path(self, node: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{node}/{table}.{self.fmt}"

    def _read(self, path: str, schema, with_files: bool = False, **options) -> DataFrame:
        df = self.spark.read.schema(schema).options(**options).format(self.fmt).load(path)
        return df.select("*", *[F.col(c).alias(name) for name, c in FILE_COLUMNS.items()]) if with_files else df

    # -- registry --------------------------------------------------------
    def registry(self) -> DataFrame:
        """Configured nodes, ``node_ord`` and ``source_node``."""
        path = self.registry_path or self._table_path("node_registry")
        return self._read(path, schemas.NODE_REGISTRY)

    def deliveries(self) -> DataFrame:
        """Files that nodes sent, one row per delivery."""
        return self._read(self._table_path("deliveries"), schemas.DELIVERIES)

    def registered_names(self) -> list[str]:
        """Node names in registry order (the registry is configuration, a few rows)."""
        rows = self.registry().orderBy("node_ord").select("source_node").collect()
        return [r.source_node for r in rows]

    def require_node(self, node: str) -> None:
        """Raise NodeNotFound unless ``node`` is registered."""
        hit = self.registry().where(F.col("source_node") == F.lit(node)).limit(1).count()
        if not hit:
            raise NodeNotFound(node)

    # -- scans -----------------------------------------------------------
    def table(self, table: str, with_files: bool = False) -> DataFrame:
        """Every stored row of ``table`` across nodes, with ``source_node``.

        ``with_files`` adds the columns ``FILE_COLUMNS``.
        """
        schema = schemas.NODE_TABLES[table]
        if self.layout == "table":
            return self._read(self._table_path(table), schema, with_files)
        if with_files:
            schema = T.StructType([*schema.fields, T.StructField("_file", T.StringType()),
                                   T.StructField("_changed", T.TimestampType())])
        frames = [self.node_frame(n, table, with_files) for n in self.registered_names()]
        return union_by_name(frames, schema)

    def node_frame(self, node: str, table: str, with_files: bool = False) -> DataFrame:
        """One node's rows of ``table`` with ``source_node``, without a registry check."""
        schema = schemas.NODE_TABLES[table]
        if self.layout == "table":
            return self._read(self._table_path(table), schema, with_files).where(
                F.col("source_node") == F.lit(node))
        bare = schemas.node_schema_without_node(table)
        try:
            df = self._read(self._node_path(node, table), bare, with_files)
        except AnalysisException as err:
            if not is_missing_path(err):
                raise
            raise NodeUnreadable(node, table, err) from err
        return tag_source_node(df, node, "source_node").select(
            *schema.fieldNames(), *(FILE_COLUMNS if with_files else []))

    def damaged_nodes(self, table: str) -> list[str]:
        """Nodes of which a file of ``table`` can't be opened, in a table partitioned by node.

        One job opens every file and reads no column. Only if it fails, a second one skips
        what it can't open and counts each node's files; nodes with fewer than are listed
        are opened alone, as a file without rows isn't counted either. Every
        registered node is named where the damaged file may hold rows of any.
        """
        path, schema = self._table_path(table), schemas.NODE_TABLES[table]
        if opens(self._read(path, schema)):
            return []
        listed = Counter(unquote(part[0]) for file in self._read(path, schema).inputFiles()
                         if (part := re.findall("/source_node=([^/]*)/", file)))
        if not listed:
            return self.registered_names()
        opened = self._read(path, schema, with_files=True, ignoreCorruptFiles=True).groupBy("source_node").agg(
            F.count_distinct("_file")).collect()
        return sorted(n for n in (listed - Counter(dict(map(tuple, opened)))) if not opens(self.node_frame(n, table)))

    def extract(self, node: str, table: str) -> DataFrame:
        """The whole table of one registered node, as declared, without ``source_node``."""
        self.require_node(node)
        return self.node_frame(node, table).select(*schemas.node_columns(table))

    def routed(self, node: str, table: str, tag: str = "chapter") -> DataFrame:
        """One registered node's rows, node columns then the node name as ``tag``."""
        self.require_node(node)
        df = self.node_frame(node, table).select(*schemas.node_columns(table))
        return tag_source_node(df, node, tag)

    def scan(self, table: str, chapter: str | None = None) -> DataFrame:
        """All nodes, or the named node, with ``source_node`` kept (report input)."""
        if chapter:
            self.require_node(chapter)
            return self.node_frame(chapter, table)
        if self.tolerant:
            rows = self.scan_tolerant(table, "source_node").frame
            return rows.select(*schemas.NODE_TABLES[table].fieldNames())
        return self.table(table)

    def scan_tolerant(self, table: str, tag: str = "chapter") -> TolerantScan:
        """Union of the table over the registered nodes that can be read.

        A node whose data cannot be opened is skipped and named in ``skipped``
        (and logged) instead of failing the report. Every file is opened first, without
        reading a column, so a damaged file is found before the report runs.
        """
        cols = schemas.node_columns(table)
        if self.layout == "table":
            try:
                df = self.table(table)
                skipped = self.damaged_nodes(table)
            except AnalysisException as err:
                if not is_missing_path(err):
                    raise
                skipped = self.registered_names()
            if skipped:
                log.warning("skipping nodes whose %s can't be read: %s", table, ", ".join(skipped))
                if not set(self.registered_names()) - set(skipped):
                    return TolerantScan(empty_tagged(self.spark, table, tag), skipped)
                df = df.where(~F.col("source_node").isin(skipped))     # leaves out their folders
            reg = self.registry().select("source_node")
            df = df.join(reg, "source_node", "left_semi")
            return TolerantScan(df.select(*cols, F.col("source_node").alias(tag)), skipped)
        frames, skipped = [], []
        for node in self.registered_names():
            try:
                frame = self.node_frame(node, table)
                frame.count()
                frames.append(frame)
            except (NodeUnreadable, PySparkException, Py4JJavaError) as err:
                log.warning("skipping node %s: %s", node, err)
                skipped.append(node)
        df = union_by_name(frames, schemas.NODE_TABLES[table])
        return TolerantScan(df.select(*cols, F.col("source_node").alias(tag)), skipped)

    def scan_strict(self, table: str, with_files: bool = False) -> DataFrame:
        """All registered nodes for loading; any unreadable node raises.

        Adds the node's ``node_ord`` after ``source_node``; rows of nodes that
        are not registered are not loaded.
        """
        try:
            df = self.table(table, with_files)
        except AnalysisException as err:
            if not is_missing_path(err):
                raise
            raise NodeUnreadable("*", table, err) from err
        return df.join(self.registry(), "source_node", "inner").select(
            *schemas.node_columns(table), "source_node", "node_ord", *(FILE_COLUMNS if with_files else []))


def opens(df: DataFrame) -> bool:
    """Whether all files of ``df`` can be opened."""
    try:
        df.count()
        return True
    except (PySparkException, Py4JJavaError) as err:
        log.warning("a file can't be opened: %s", err)
        return False


def tag_source_node(df: DataFrame, node: str, tag: str = "chapter") -> DataFrame:
    """Append the node name as the last column."""
    return df.withColumn(tag, F.lit(node))


def empty_tagged(spark: SparkSession, table: str, tag: str) -> DataFrame:
    schema = schemas.node_schema_without_node(table).add(tag, "string")
    return spark.createDataFrame([], schema)


def union_by_name(frames: list[DataFrame], schema=None) -> DataFrame:
    """Bag union by column name; columns missing from an input become null.

    With no inputs, an empty frame of ``schema`` is returned.
    """
    if not frames:
        if schema is None:
            raise ValueError("union of no inputs needs a schema")
        return SparkSession.getActiveSession().createDataFrame([], schema)
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    if schema is not None:
        out = out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in out.columns
                           else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in schema.fields])
    return out

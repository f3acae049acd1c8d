"""Node tables kept in embedded database files (DuckDB) instead of Parquet.

Layout: ``{folder}/source_node=<node>/<part>.duckdb``, each file holding the
node table (without ``source_node``). A node may have several part files.

Reading is a Spark Python data source (``format("nodedb")``): the driver
only lists files; each file is one input partition, opened read-only on an
executor and streamed back as Arrow record batches. Spark does all further
work (filters, joins, aggregates) on the rows it yields.

Writing (``export_node_databases``) runs on the executors as well: every
task appends its rows to one database file per node it holds.
"""

from __future__ import annotations

import glob
import os
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from nodestar import schemas
from nodestar.session import local_path, ship_package

FORMAT = "nodedb"
BATCH_ROWS = 65536


class _FilePartition(InputPartition):
    def __init__(self, path: str, node: str):
        super().__init__((path, node))
        self.path, self.node = path, node


def _node_of(path: str) -> str:
    for part in reversed(path.split(os.sep)):
        if part.startswith("source_node="):
            return part[len("source_node="):]
    raise ValueError(f"no source_node folder in {path}")


class NodeDatabaseReader(DataSourceReader):
    def __init__(self, folder: str, table: str, schema: T.StructType):
        self.folder, self.table, self.schema = folder, table, schema

    def partitions(self):
        files = sorted(glob.glob(os.path.join(self.folder, "source_node=*", "*.duckdb")))
        return [_FilePartition(f, _node_of(f)) for f in files]

    def read(self, partition) -> Iterator:
        import duckdb
        import pyarrow as pa

        cols = [f.name for f in self.schema.fields if f.name != "source_node"]
        con = duckdb.connect(partition.path, read_only=True)
        try:
            quoted = ", ".join(f'"{c}"' for c in cols)
            reader = con.sql(f'SELECT {quoted} FROM "{self.table}"').to_arrow_reader(BATCH_ROWS)
            for batch in reader:
                node = pa.array([partition.node] * batch.num_rows, pa.string())
                arrays = [node] + [batch.column(i) for i in range(len(cols))]
                yield pa.RecordBatch.from_arrays(arrays, names=["source_node"] + cols)
        finally:
            con.close()


class NodeDatabaseSource(DataSource):
    """``spark.read.format("nodedb").option("table", t).load(folder)``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        return schemas.NODE_TABLES[self.options["table"]]

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return NodeDatabaseReader(self.options["path"], self.options["table"], schema)


def register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(NodeDatabaseSource)


def _posix(folder: str) -> str:
    path = local_path(folder)
    if path is None:
        raise ValueError(f"database files need a mounted (POSIX) folder, got {folder!r}")
    return path


def read_node_databases(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Every node's ``table`` from the database files under ``folder``, as declared."""
    register(spark)
    return spark.read.format(FORMAT).option("table", table).load(_posix(folder))


def export_node_databases(df: DataFrame, folder: str, table: str) -> DataFrame:
    """Write a node table as database files, one per (task, node); returns a manifest.

    The manifest has one row per written file: node, path and row count.
    """
    cols = [f.name for f in schemas.NODE_TABLES[table].fields if f.name != "source_node"]
    ddl = schemas.node_schema_without_node(table)
    folder = _posix(folder)

    def write(batches):
        import duckdb
        import pandas as pd

        cons, counts, paths = {}, {}, {}
        try:
            for pdf in batches:
                for node, part in pdf.groupby("source_node", sort=False):
                    if node not in cons:
                        d = os.path.join(folder, f"source_node={node}")
                        os.makedirs(d, exist_ok=True)
                        paths[node] = os.path.join(d, f"part-{uuid.uuid4().hex}.duckdb")
                        con = duckdb.connect(paths[node])
                        con.execute(f'CREATE TABLE "{table}" ({_duck_columns(ddl)})')
                        cons[node], counts[node] = con, 0
                    rows = part[cols]
                    cons[node].register("batch_rows", rows)
                    cons[node].execute(f'INSERT INTO "{table}" SELECT * FROM batch_rows')
                    cons[node].unregister("batch_rows")
                    counts[node] += len(rows)
        finally:
            for con in cons.values():
                con.close()
        yield pd.DataFrame({"source_node": list(counts), "path": [paths[n] for n in counts],
                            "rows": [counts[n] for n in counts]})

    ship_package(df.sparkSession)
    manifest = "source_node string, path string, rows long"
    return df.select("source_node", *cols).where(F.col("source_node").isNotNull()).mapInPandas(
        write, manifest)


def _duck_columns(schema: T.StructType) -> str:
    names = {T.LongType: "BIGINT", T.IntegerType: "INTEGER", T.StringType: "VARCHAR",
             T.DateType: "DATE", T.BooleanType: "BOOLEAN", T.TimestampType: "TIMESTAMP"}
    out = []
    for f in schema.fields:
        if isinstance(f.dataType, T.DecimalType):
            typ = f"DECIMAL({f.dataType.precision},{f.dataType.scale})"
        else:
            typ = names[type(f.dataType)]
        out.append(f'"{f.name}" {typ}')
    return ", ".join(out)

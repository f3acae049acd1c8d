"""Reading the text tables, tables staged in the shared folder, and Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nodestar.session import ship_package, work_dir

ROWS_AT_ONCE = 512


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps start from the written table, so a lost executor costs no
    earlier work and a table used twice is computed once.
    """
    spark = df.sparkSession
    path = work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_columns(df: DataFrame, function: Callable[[dict[str, list]], dict[str, list]],
                schema: str | StructType) -> DataFrame:
    """Apply ``function`` to small slices of rows in Python workers.

    It gets a mapping from column name to a list of values and returns new columns;
    columns of ``schema`` that it doesn't return are taken from ``df`` as they are.
    A slice has at most ``ROWS_AT_ONCE`` rows, which bounds memory when texts are long.
    """
    spark = df.sparkSession
    ship_package(spark)
    target = spark.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(target)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                new = function(Memo(lambda name, part=part: part.column(name).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(new[f.name], f.type) if f.name in new else part.column(f.name).cast(f.type)
                     for f in arrow], schema=arrow)

    return df.mapInArrow(run, target)


class Memo(dict):
    """Results of ``make`` by key; emptied when it holds ``limit`` of them."""

    def __init__(self, make: Callable, limit: int = 400_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value

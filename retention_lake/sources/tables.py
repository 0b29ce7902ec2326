"""Reading source extracts with their declared schemas, and writing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from .schemas import DEFAULTS, SOURCE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet extracts."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a whole Parquet table, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def apply_defaults(df: DataFrame, schema: T.StructType,
                   defaults: dict[str, object]) -> DataFrame:
    """Conform ``df`` to ``schema``: cast present columns, fill absent ones.

    An absent column gets its declared default (NULL when it has none); a
    NULL that is present in the data stays NULL.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one source extract: declared types, defaults for absent columns."""
    schema = SOURCE_SCHEMAS[name]
    raw = spark.read.parquet(path)
    if [f.name for f in raw.schema.fields] == schema.fieldNames() and all(
            a.dataType == b.dataType for a, b in zip(raw.schema.fields, schema.fields)):
        return raw
    return apply_defaults(raw, schema, DEFAULTS.get(name, {}))


class Sources:
    """The app's source tables in one folder of Parquet extracts, read lazily."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name in SOURCE_SCHEMAS:
                self._cache[name] = read_source(self.spark, self.path(name), name)
            else:
                self._cache[name] = table_scan(self.spark, self.path(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or an empty one
            raise
        return None

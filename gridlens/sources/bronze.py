"""Reading the raw inputs: the three response logs and the region seed.

A response log may lie in two places of its folder: a file or folder
``<log>.parquet``, and the appends of ingestion runs under ``<log>/``.  Both
together are the log; every reader here, streams included, takes both.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.sources import schemas, storage

LOG_NAMES = ("balance_response", "generation_response", "market_response")
_APPENDS = "load_date=*/batch=*"


@dataclass(frozen=True)
class Sources:
    """Locations of the raw inputs.  Any Parquet file or folder works for each."""

    balance: str
    generation: str
    market: str
    regions: str

    @classmethod
    def in_folder(cls, folder: str) -> "Sources":
        """Inputs stored side by side as ``<folder>/<table>.parquet``."""
        base = folder.rstrip("/")
        return cls(balance=f"{base}/balance_response.parquet",
                   generation=f"{base}/generation_response.parquet",
                   market=f"{base}/market_response.parquet",
                   regions=f"{base}/geo_regions.parquet")

    def stream_path(self, log_name: str) -> str:
        """A glob matching both places of a log, as ``readStream`` wants."""
        stem, _, last = self.log_path(log_name).rstrip("/").rpartition("/")
        return f"{stem}/{{{last},{last.removesuffix('.parquet')}/{_APPENDS}}}"

    def log_paths(self, spark: SparkSession, log_name: str) -> list[str]:
        """The places where a log has been stored, at least one."""
        path = self.log_path(log_name).rstrip("/")
        found = [p for p in (path, path.removesuffix(".parquet")) if storage.path_exists(spark, p)]
        if not found:
            raise FileNotFoundError(f"{log_name} is stored neither at {path} nor as appends beside it")
        return sorted(set(found))

    def log_path(self, log_name: str) -> str:
        return {"balance_response": self.balance,
                "generation_response": self.generation,
                "market_response": self.market}[log_name]


class EnvelopeError(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _check_stored_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    # The Parquet footers say what was stored; a declared read schema alone
    # would silently turn a missing column into nulls.  A Spark job merges the
    # footers of all files and fails where two of them disagree on a type.
    try:
        stored_files = spark.read.option("mergeSchema", True).parquet(path)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise EnvelopeError(f"{path}: files store a column with different types: {error}") from error
    stored = {f.name: f.dataType for f in stored_files.schema.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise EnvelopeError(f"{path}: column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise EnvelopeError(
                f"{path}: column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    _check_each_file(spark, stored_files.inputFiles(), declared)


def _check_each_file(spark: SparkSession, files: list[str], declared: T.StructType) -> None:
    """Refuse a file that lacks a column which others have; the merged schema hides it."""
    if len(files) < 2:
        return
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def missing(file: str) -> list[str]:
        footer = jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(conf, jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)))
        stored = footer.getFileMetaData().getSchema()
        return [name for name in declared.fieldNames() if not stored.containsField(name)]

    with ThreadPoolExecutor(max_workers=16) as pool:
        for file, names in zip(files, pool.map(missing, files)):
            if names:
                raise EnvelopeError(f"{file}: column {', '.join(names)} is missing")


def _read_parquet(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    # A declared schema carries no not-null flags into the scan.
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in declared.fields])
    return spark.read.schema(nullable).parquet(path)


def read_response_log(spark: SparkSession, path: str, log_name: str,
                      validate: bool = True) -> DataFrame:
    """One response log read with its declared envelope schema."""
    declared = schemas.RESPONSE_LOGS[log_name]
    if validate:
        _check_stored_schema(spark, path, declared)
    return _read_parquet(spark, path, declared).select(*declared.fieldNames())


def read_stored_log(spark: SparkSession, sources: Sources, log_name: str) -> DataFrame:
    """A response log with everything that ingestion runs have appended to it."""
    parts = [read_response_log(spark, path, log_name) for path in sources.log_paths(spark, log_name)]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def bronze_scan(spark: SparkSession, sources: Sources) -> DataFrame:
    """All three logs as one typed table, tagged with the log's name.

    Nothing is filtered or parsed; replayed copies stay.  The generation and
    market logs have no region, so their ``geo_id`` is null.
    """
    frames = []
    for name in LOG_NAMES:
        df = read_stored_log(spark, sources, name)
        if "geo_id" not in df.columns:
            df = df.withColumn("geo_id", F.lit(None).cast("string"))
        frames.append(df.withColumn("source_name", F.lit(name)))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out.select(*[f.name for f in schemas.BRONZE_SCAN.fields])


def seed_load(spark: SparkSession, path: str,
              schema: T.StructType = schemas.GEO_REGIONS) -> DataFrame:
    """Load the region seed with a declared schema: a CSV with a header, or Parquet."""
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    if path.lower().endswith(".csv"):
        return (spark.read.schema(nullable).option("header", True)
                .option("encoding", "UTF-8").option("mode", "FAILFAST").csv(path))
    _check_stored_schema(spark, path, schema)
    return spark.read.schema(nullable).parquet(path)

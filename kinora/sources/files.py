"""File and database sources and sinks of the landed data.

Readers take declared schemas so that no inference job runs and columns bind by name.
Text formats (CSV, TSV, XML, JSON) are read once and should be staged as Parquet: gzip
and multi-line CSV files cannot be split across tasks, Parquet can.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV dialect of the exchanged files: header, double-quote quoting with doubled quotes,
# multi-line fields, white space kept, NULL written as \N and "" as a quoted empty field.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N", "emptyValue": '""'}
# Reading back: \N is NULL and a quoted empty field is the empty string.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": ""}
# Tab-separated dumps: no quoting at all, \N marks NULL.
TSV_OPTIONS = {"header": "true", "sep": "\t", "quote": "\u0000", "nullValue": "\\N",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _per_text(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if f.dataType.typeName() == "string"
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def mark_texts(df: DataFrame) -> DataFrame:
    """A text that reads ``\\N`` gets one more backslash, so that it isn't taken for NULL."""
    return _per_text(df, lambda c: F.when(c.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c))


def unmark_texts(df: DataFrame) -> DataFrame:
    return _per_text(df, lambda c: F.when(c.rlike(r"\A\\{2,}N\z"), F.substring(c, 2, 2**31 - 1))
                     .otherwise(c))


def _as_struct(spark: SparkSession, schema: str | StructType) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def _cast_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast each; bad values become NULL."""
    return df.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def read_csv(spark: SparkSession, path: str, schema: str | StructType | None = None,
             na_values: Sequence[str] = ()) -> DataFrame:
    """CSV with a header, quoted multi-line fields and doubled quotes.

    With a schema, every column is read as text and then cast by name, because a reader
    schema binds by position; extra file columns are ignored.  ``na_values`` lists extra
    whole-cell tokens that mean NULL (opt-in: words such as ``None`` can be real titles).
    """
    raw = unmark_texts(spark.read.options(**CSV_READ_OPTIONS).csv(path))
    for token in na_values:
        raw = raw.select(*[F.when(F.col(f"`{c}`") != F.lit(token), F.col(f"`{c}`"))
                           .alias(c) for c in raw.columns])
    if schema is None:
        return raw
    return _cast_by_name(raw, _as_struct(spark, schema))


def read_tsv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Tab-separated dumps (gzip allowed): no quote character, ``\\N`` as NULL."""
    raw = spark.read.options(**TSV_OPTIONS).csv(path)
    return _cast_by_name(raw, _as_struct(spark, schema))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """UTF-8 CSV with a header, one file per partition, white space kept.

    An existing folder is an error unless the caller asks to overwrite or append it."""
    mark_texts(df).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Snappy Parquet; an existing folder is an error unless the caller asks otherwise."""
    df.write.mode(mode).parquet(path, compression="snappy")


def read_parquet(spark: SparkSession, path: str,
                 schema: str | StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def _empty_if_missing(spark: SparkSession, schema: str, read) -> DataFrame:
    try:
        return read()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_sitemaps(spark: SparkSession, path_glob: str) -> DataFrame:
    """Every ``<url><loc>`` of a set of sitemap XML files, one row per entry.

    A corrupt file yields NULL entries, which are dropped; a missing path yields nothing.
    """
    def read():
        return (spark.read.format("xml").option("rowTag", "url")
                .option("mode", "PERMISSIVE").option("ignoreSurroundingSpaces", "false")
                .schema("loc string").load(path_glob))
    return _empty_if_missing(spark, "loc string", read).where(F.col("loc").isNotNull())


API_PAGE_SCHEMA = (
    "page int, total_pages int, total_results int, results array<struct<id: bigint, "
    "title: string, overview: string, release_date: string, vote_average: double, "
    "vote_count: bigint, popularity: double, poster_path: string, genre_ids: array<int>>>")
CODE_LOOKUP_SCHEMA = "genres array<struct<id: int, name: string>>"


def read_api_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per element of ``results`` across landed JSON pages (one page per line or
    file); a failed page adds nothing."""
    pages = _empty_if_missing(spark, API_PAGE_SCHEMA,
                              lambda: spark.read.schema(API_PAGE_SCHEMA).json(path))
    return pages.select("page", F.inline("results"))


def read_code_lookup(spark: SparkSession, path: str) -> DataFrame:
    """``{"genres": [{"id", "name"}]}`` documents to an (id, name) table; empty on failure."""
    docs = _empty_if_missing(spark, CODE_LOOKUP_SCHEMA,
                             lambda: spark.read.schema(CODE_LOOKUP_SCHEMA).json(path))
    return docs.select(F.inline("genres"))


def read_sql(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
             lower: int | None = None, upper: int | None = None, num_partitions: int = 8,
             properties: dict[str, str] | None = None) -> DataFrame:
    """Result of a query on a relational database, read in parallel ranges of
    ``partition_column`` when given.  Credentials come in ``properties``, never in logs."""
    reader = spark.read.format("jdbc").option("url", url) \
        .option("dbtable", f"({query}) AS q").options(**(properties or {}))
    if partition_column:
        reader = reader.option("partitionColumn", partition_column) \
            .option("lowerBound", lower).option("upperBound", upper) \
            .option("numPartitions", num_partitions)
    return reader.load()


def write_sql(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
              mode: str = "append") -> None:
    """Append rows to a database table (each partition commits on its own)."""
    df.write.format("jdbc").option("url", url).option("dbtable", table) \
        .options(**(properties or {})).mode(mode).save()

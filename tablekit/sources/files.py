"""Readers and writers for the file formats the reports consume and produce.

Every reader returns a lazy DataFrame and takes an optional ``StructType`` (or
DDL string); a declared schema skips the inference pass over the input, which
on large inputs is a full extra scan.  Writers never collect rows to the driver:
they write with Spark's own file sinks, one file only when asked for.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

Schema = StructType | str | None


def table(spark: SparkSession, folder: str, name: str, schema: Schema = None) -> DataFrame:
    """Scan the Parquet table ``name`` stored as ``{folder}/{name}.parquet``.

    Column pruning and filter pushdown reach the Parquet scan, so callers may
    select and filter freely afterwards.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder, in column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_jsonl(spark: SparkSession, path: str, schema: Schema = None) -> DataFrame:
    """One JSON object per line; fields absent from a record read as null."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def _typed(df: DataFrame, schema: StructType, null_tokens: Sequence[str]) -> DataFrame:
    """Null the tokens (after trimming) and cast leniently to the declared types."""
    tokens = [t.strip() for t in null_tokens]
    cols = []
    for field in schema.fields:
        raw = F.col(f"`{field.name}`")
        if tokens:
            raw = F.when(F.trim(raw).isin(tokens), F.lit(None)).otherwise(raw)
        if isinstance(field.dataType, StringType):
            cols.append(raw.alias(field.name))
        else:
            cols.append(raw.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _number_types(df: DataFrame) -> StructType:
    """The narrowest of int, bigint and double that reads every value of a text column, else text."""
    kinds = {"int": IntegerType(), "bigint": LongType(), "double": DoubleType()}
    counts = df.agg(*[F.count(F.col(f"`{c}`").try_cast(k) if k else F.col(f"`{c}`")).alias(f"{i}{k}") for i, c in enumerate(df.columns) for k in ("", *kinds)]).first()
    found = [next((k for k in kinds if counts[f"{i}"] and counts[f"{i}{k}"] == counts[f"{i}"]), None) for i in range(len(df.columns))]
    return StructType([StructField(c, kinds.get(k, StringType()), True) for c, k in zip(df.columns, found)])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema = None,
    null_tokens: Sequence[str] = (),
    date_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Headed UTF-8 CSV.

    ``null_tokens`` may hold several markers (Spark's ``nullValue`` takes one),
    so with a schema every column is first read as text, the markers are
    nulled and the rest is cast with ``try_cast``: an unreadable value becomes
    null instead of failing the job.  Without a schema, columns of numbers are
    recognised after that.  Quotes within quotes are doubled.  ``date_cols`` maps column names to a
    date-time pattern such as ``MM/dd/yyyy``.
    """
    reader = spark.read.option("header", True).option("encoding", "UTF-8").option("mode", "PERMISSIVE").option("escape", '"')
    if schema is None and null_tokens:
        text = reader.csv(path)
        df = _typed(text, _number_types(_typed(text, text.schema, null_tokens)), null_tokens)
    elif schema is None:
        df = reader.option("inferSchema", True).csv(path)
    else:
        declared = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        text_schema = StructType([f.__class__(f.name, StringType(), True) for f in declared.fields])
        df = _typed(reader.schema(text_schema).csv(path), declared, null_tokens)
    for name, fmt in (date_cols or {}).items():
        df = df.withColumn(name, F.try_to_timestamp(F.col(name).cast("string"), F.lit(fmt)))
    return df


def read_tsv(spark: SparkSession, path: str, schema: Schema = None) -> DataFrame:
    """Tab-separated text with a header; quoting is off, short rows are padded with nulls."""
    reader = (
        spark.read.option("header", True)
        .option("sep", "\t")
        .option("quote", "")
        .option("mode", "PERMISSIVE")
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_table(
    spark: SparkSession,
    name: str,
    jdbc_url: str | None = None,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan a stored relational table: a catalog table, or a JDBC table.

    A JDBC read is split into ``num_partitions`` range queries on
    ``partition_column`` when given, so that no single task pulls the table.
    """
    if jdbc_url is None:
        return spark.table(name)
    props = dict(properties or {})
    if partition_column is not None and bounds is not None and num_partitions:
        return spark.read.jdbc(
            jdbc_url,
            name,
            column=partition_column,
            lowerBound=bounds[0],
            upperBound=bounds[1],
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(jdbc_url, name, properties=props)


def write_table(df: DataFrame, name: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Create (or replace, or append to) the catalog table ``name`` with the rows of ``df``."""
    df.write.mode(mode).format(fmt).saveAsTable(name)


def csv_to_jsonl(
    spark: SparkSession,
    src: str,
    dst: str,
    schema: Schema = None,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Convert headed CSV to JSON lines, writing null fields explicitly; returns the typed rows."""
    df = read_csv(spark, src, schema=schema, null_tokens=null_tokens)
    write_json(df, dst)
    return df


def _as_text(col: Column) -> Column:
    """Render a value for plain-text output; a null becomes an empty field."""
    return F.coalesce(col.cast("string"), F.lit(""))


def format_lines(df: DataFrame, sep: str = "\t", template: str | None = None) -> DataFrame:
    """Render each row as one text line: fields joined by ``sep`` or filled into a ``format_string`` template."""
    fields = [_as_text(F.col(f"`{c}`")) for c in df.columns]
    if template is not None:
        line = F.format_string(template, *fields)
    else:
        line = F.concat_ws(sep, *fields)
    return df.select(line.alias("value"))


def write_lines(
    df: DataFrame,
    path: str,
    sep: str = "\t",
    template: str | None = None,
    order_by: Sequence[Column | str] = (),
    single_file: bool = False,
) -> None:
    """Unquoted delimited (or templated) text.

    With ``single_file`` one task sorts and writes all rows, which a single file
    in a sure order requires; the sort spills to disk if need be.
    """
    out = df.repartition(1) if single_file else df
    if order_by:
        out = out.sortWithinPartitions(*order_by) if single_file else out.orderBy(*order_by)
    lines = format_lines(out, sep=sep, template=template)
    lines.write.mode("overwrite").text(path)


def write_csv(df: DataFrame, path: str, order_by: Sequence[Column | str] = (), partition_by: Sequence[str] = ()) -> None:
    """CSV with a header row; with ``partition_by`` one folder (and file) per value."""
    if partition_by:
        # one task per value, rows sorted inside it, so each folder gets one ordered file
        out = df.repartition(*partition_by)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
        out.write.mode("overwrite").option("header", True).partitionBy(*partition_by).csv(path)
        return
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").option("header", True).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """JSON lines, one record per row, null fields written as ``null``."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def date_range(
    spark: SparkSession,
    start: str,
    periods: int,
    end: str | None = None,
    name: str = "ts",
) -> DataFrame:
    """Calendar table of ``periods`` timestamps.

    Daily steps from ``start``; or, with ``end``, equal steps that include both
    ends (the step is computed in microseconds so that it is exact).
    """
    base = F.to_timestamp_ntz(F.lit(start))
    idx = F.col("id")
    if end is None:
        ts = F.timestamp_add("DAY", idx, base)
    else:
        stop = F.to_timestamp_ntz(F.lit(end))
        span = F.unix_micros(stop.cast("timestamp")) - F.unix_micros(base.cast("timestamp"))
        step = F.when(F.lit(periods) > 1, span / F.lit(max(periods - 1, 1))).otherwise(F.lit(0))
        ts = F.timestamp_add("MICROSECOND", F.round(idx * step).cast("long"), base)
    return spark.range(periods).select(ts.alias(name))


def query(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame] | None = None, params: Mapping | None = None) -> DataFrame:
    """Run SQL over named DataFrames with bound parameters.

    Tables are referenced as ``{name}`` in the text and parameters as
    ``:name``; values are bound, never spliced into the query text.
    """
    return spark.sql(sql, args=dict(params or {}), **dict(tables or {}))

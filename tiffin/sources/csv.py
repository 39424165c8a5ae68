"""CSV exports bound to a declared schema by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stand-in the parser returns for a quoted empty field (""), so that an empty
# text can be told apart from an unquoted empty field, which means NULL.
EMPTY_TEXT_MARK = "\u0000"

# Reader options: header skipped (its names are ignored, fields bind by
# position), malformed values become NULL and the row is kept, RFC 4180
# quoting with doubled quotes, spaces kept.
CSV_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": EMPTY_TEXT_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _as_schema(schema: T.StructType | str) -> T.StructType:
    return schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)


def restore_empty_text(df: DataFrame) -> DataFrame:
    """Turn the quoted-empty marker back into '' in every text column."""
    cols: list[Column | str] = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(F.when(F.col(f.name) == EMPTY_TEXT_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(f.name)
    return df.select(*cols)


def csv_scan(spark: SparkSession, path: str | list[str], schema: T.StructType | str, **options) -> DataFrame:
    """Read CSV files (a file, a folder or a list) with a declared schema.

    Fields bind by position; a field that does not parse as its type becomes
    NULL and the row stays; short lines are padded with NULL and long lines
    cut.  Uncompressed files are split across tasks.  Extra ``options`` go
    to Spark's CSV reader (for example ``multiLine=True`` for quoted line
    breaks).
    """
    opts = {**CSV_OPTIONS, **{k: str(v) if isinstance(v, bool) else v for k, v in options.items()}}
    df = spark.read.schema(_as_schema(schema)).options(**opts).csv(path)
    return restore_empty_text(df) if opts.get("emptyValue") == EMPTY_TEXT_MARK else df


def parse_csv_lines(lines: DataFrame, schema: T.StructType | str, line_col: str = "line", **options) -> DataFrame:
    """Parse a column of CSV lines with the same rules as :func:`csv_scan`."""
    schema = _as_schema(schema)
    opts = {k: v for k, v in {**CSV_OPTIONS, **options}.items() if k not in ("header",)}
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = lines.select(F.from_csv(F.col(line_col), ddl, opts).alias("r"))
    df = parsed.select(*[F.col("r").getField(f.name).alias(f.name) for f in schema.fields])
    return restore_empty_text(df) if opts.get("emptyValue") == EMPTY_TEXT_MARK else df

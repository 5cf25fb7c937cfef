"""File sources and sinks: CSV, delimited text, JSON lines, Parquet and text.

Readers take a declared schema by default, so no inference pass scans the data;
inference is available for exploration. Writers replace earlier output and can
partition by columns so later reads prune folders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             header: bool = True, date_format: str | None = None,
             timestamp_format: str | None = None) -> DataFrame:
    """Typed CSV scan; values that do not fit the schema become null."""
    reader = spark.read.option("header", header).option("mode", "PERMISSIVE")
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str, infer: bool = True, header: bool = True) -> DataFrame:
    """CSV scan with inferred types, or every column as a string when ``infer`` is false."""
    return spark.read.csv(path, header=header, inferSchema=infer)


def read_delimited(spark: SparkSession, path: str, sep: str, schema: StructType | str | None = None,
                   header: bool = False) -> DataFrame:
    """Tab, semicolon, pipe or multi-character separated text (for example ``::``)."""
    reader = spark.read.option("sep", sep).option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_quoted(spark: SparkSession, path: str, schema: StructType | str | None = None,
                    escape: str = '"', trim: bool = True, header: bool = True) -> DataFrame:
    """CSV whose text fields double their quotes, optionally padded with blanks."""
    reader = (spark.read.option("header", header).option("quote", '"').option("escape", escape)
              .option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", trim).option("ignoreTrailingWhiteSpace", trim))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines, typed by ``schema`` or inferred; an absent field is null.

    A declared schema may hold arrays, maps and structs, which restores nested
    columns written by :func:`write_json`.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Self-describing Parquet scan, including vector columns."""
    return spark.read.parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text, in column ``value``."""
    return spark.read.text(path)


def strict_pairs(text: str, count: int, pair_sep: str = ",", kv_sep: str = "=") -> Column:
    """Whether a line consists of ``count`` pairs of exactly ``key<sep>value``. False for null."""
    pairs = F.split(F.col(text), _regex_quote(pair_sep), -1)
    well_formed = F.forall(pairs, lambda p: F.size(F.split(p, _regex_quote(kv_sep), -1)) == 2)
    return F.coalesce(well_formed & (F.size(pairs) == count), F.lit(False))


def parse_kv_strict(lines: DataFrame, columns: list[str], text: str = "value",
                    pair_sep: str = ",", kv_sep: str = "=") -> DataFrame:
    """``k=v,k=v`` lines to columns taken by position.

    A line with any pair that is not exactly ``key<sep>value`` is dropped, and so
    is a line with the wrong number of pairs.
    """
    pairs = F.split(F.col(text), _regex_quote(pair_sep), -1)
    values = F.transform(pairs, lambda p: F.split(p, _regex_quote(kv_sep), -1).getItem(1))
    kept = lines.where(strict_pairs(text, len(columns), pair_sep, kv_sep))
    return kept.select(*[values.getItem(i).alias(c) for i, c in enumerate(columns)])


def parse_kv_sparse(lines: DataFrame, columns: list[str], text: str = "value",
                    pair_sep: str = ",", kv_sep: str = ":") -> DataFrame:
    """``k:v`` lines with optional keys to columns by key name.

    Keys and values are trimmed and lower-cased; an absent key gives null and the
    last value of a repeated key wins.
    """
    value_pattern = "^[^" + _regex_quote(kv_sep) + "]*" + _regex_quote(kv_sep) + "(.*)$"
    pairs = F.filter(F.split(F.col(text), _regex_quote(pair_sep)), lambda p: F.instr(p, kv_sep) > 0)
    entries = F.transform(pairs, lambda p: F.struct(
        F.lower(F.trim(F.substring_index(p, kv_sep, 1))).alias("k"),
        F.lower(F.trim(F.regexp_extract(p, value_pattern, 1))).alias("v")))
    def last_value(name: str) -> Column:
        matching = F.filter(entries, lambda e: e["k"] == F.lit(name))
        return F.try_element_at(matching, F.lit(-1))["v"].alias(name)

    return lines.select(*[last_value(c) for c in columns])


def parse_records(lines: DataFrame, schema: StructType, text: str = "value", sep: str = ",",
                  missing: str | None = "?") -> DataFrame:
    """Delimited strings to typed rows.

    A line is rejected when its field count differs from the schema, when any
    field equals the ``missing`` marker, or when a field does not convert.
    """
    parts = F.split(F.col(text), _regex_quote(sep))
    typed = [F.trim(parts.getItem(i)).try_cast(f.dataType).alias(f.name)
             for i, f in enumerate(schema.fields)]
    ok = F.size(parts) == len(schema.fields)
    if missing is not None:
        ok = ok & ~F.exists(parts, lambda p: F.trim(p) == missing)
    checked = lines.where(ok).select(*typed)
    not_null = None
    for f in schema.fields:
        cond = F.col(f.name).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return checked.where(not_null) if not_null is not None else checked


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in sep)


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True,
              single_file: bool = False, partition_by: Iterable[str] = ()) -> None:
    """CSV or TSV sink that replaces earlier output.

    ``single_file`` coalesces to one task and is meant only for small results.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").option("header", header).option("sep", sep)
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.csv(path)


def write_json(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """JSON-lines sink that keeps nested values."""
    writer = df.write.mode("overwrite")
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.json(path)


def write_parquet(df: DataFrame, path: str, partition_by: Iterable[str] = (),
                  dynamic_overwrite: bool = False) -> None:
    """Parquet sink replacing earlier output.

    With ``dynamic_overwrite`` only the partitions present in ``df`` are replaced,
    so a rerun over the same input rewrites the same partitions and leaves others.
    """
    writer = df.write.mode("overwrite")
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)


def write_lines(lines: DataFrame, path: str, text: str = "value") -> None:
    """Writes a text column as it is, one line per row, replacing earlier output."""
    lines.select(F.col(text).alias("value")).write.mode("overwrite").text(path)


def write_text_pairs(df: DataFrame, path: str, key: str, value: str) -> None:
    """Writes ``(key,value)`` lines, one per row."""
    line: Column = F.format_string("(%s,%s)", F.col(key), F.col(value))
    df.select(line.alias("value")).write.mode("overwrite").text(path)


# --- text that survives any value ------------------------------------------------

#: What stands for characters that would end a line or a field, and for null.
ESCAPES = {"\n": r"\n", "\r": r"\r", ",": r"\c", "=": r"\e"}
NULL_MARK = r"\N"


def escape_text(c: Column, chars: str = "\n\r") -> Column:
    """Doubles backslashes and writes each of ``chars`` as a backslash and a letter."""
    c = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    for ch in chars:
        c = F.replace(c, F.lit(ch), F.lit(ESCAPES[ch]))
    return c


def unescape_text(c: Column) -> Column:
    """Reverses :func:`escape_text`. Between doubled backslashes, every other backslash begins an escape."""
    def plain(part: Column) -> Column:
        for ch, code in ESCAPES.items():
            part = F.replace(part, F.lit(code), F.lit(ch))
        return part

    return F.array_join(F.transform(F.split(c, r"\\\\"), plain), "\\")


def write_escaped(df: DataFrame, path: str, sep: str = ",") -> None:
    """Separated text with a header that keeps every value: null apart from empty text, blanks, quotes and line breaks.

    Each row takes one line, so large files can still be read by many tasks.
    """
    text = [F.coalesce(escape_text(F.col(c).cast("string")), F.lit(NULL_MARK)).alias(c) for c in df.columns]
    df.select(*text).write.mode("overwrite").csv(path, sep=sep, header=True, escape='"', ignoreLeadingWhiteSpace=False,
                                                 ignoreTrailingWhiteSpace=False)


def read_escaped(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Reads what :func:`write_escaped` wrote, as ``schema``."""
    text = StructType([StructField(f.name, StringType()) for f in schema])
    rows = spark.read.schema(text).csv(path, sep=sep, header=True, escape='"', ignoreLeadingWhiteSpace=False,
                                       ignoreTrailingWhiteSpace=False)
    value = {f.name: F.coalesce(f.name, F.lit("")) for f in schema}
    return rows.select(*[F.when(value[f.name] != NULL_MARK, unescape_text(value[f.name])).cast(f.dataType).alias(f.name) for f in schema])


def write_pairs(df: DataFrame, path: str) -> None:
    """One line of ``column=value`` pairs per row, separated by commas; a null value has no pair."""
    pairs = [F.concat(F.lit(f"{c}="), escape_text(F.col(c).cast("string"), "\n\r,=")) for c in df.columns]
    df.select(F.concat_ws(",", *pairs).alias("value")).write.mode("overwrite").text(path)


def read_pairs(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads what :func:`write_pairs` wrote, as ``schema``; pairs may stand in any order."""
    pairs = spark.read.text(path).select(F.str_to_map("value", F.lit(","), F.lit("=")).alias("pairs"))
    return pairs.select(*[unescape_text(F.col("pairs")[f.name]).cast(f.dataType).alias(f.name) for f in schema])

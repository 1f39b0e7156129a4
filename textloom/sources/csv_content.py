"""Headed CSV files held as whole strings, parsed with Spark SQL expressions.

A delivery is a set of files, one row each: ``file_name, content`` plus any
tags such as ``kind``.  Files may differ in column order, so columns bind by
the header of each file; records whose field count differs from the header
are quarantined, and files lacking a required column are rejected with the
names of the absent columns.

Dialect: separator ``,``, quote ``"`` with ``""`` for a quote inside quotes,
quoted fields may span lines, records end in LF or CRLF, a leading
byte-order mark is ignored, blank lines between records are skipped and
fields are otherwise kept exactly (no trimming).

Each file is one row, so parsing is a narrow, per-file job; parallelism comes
from having many files.  Everything runs as JVM regex and array functions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.text import MISSING_TOKENS, missing_to_null

# A quoted field: "..." where "" stands for one quote.  Possessive loops keep
# Java's regex engine from recursing once per character of long texts.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# A carriage return without a line feed is part of the text.
_PLAIN = r'(?!")(?:[^,\r\n]++|\r(?!\n|\z))*+'
_FIELD = rf"(?:{_QUOTED}|{_PLAIN})"
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
# One record without its line end (group 1), then LF, CRLF or end of input.
# Each starts where the last one ended; a line that is no record is taken whole.
RECORD_PATTERN = rf"\G({_RECORD}(?=\r?\n|\z)|[^\n]*?(?=\r?\n|\z))(?:\r?\n|\z)"
# Applied to ',' + record: group 1 is a quoted field's inside, group 2 a plain field.
FIELD_PATTERN = r'(?:,)(?:"([^"]*+(?:""[^"]*+)*+)"(?=,|\z)|([^,]*+))'

BOM = "\ufeff"

LABELLED_COLUMNS = ("text", "label")
TEST_COLUMNS = ("id", "text")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def without_bom(content: Column | str) -> Column:
    return F.regexp_replace(_col(content), F.lit("^" + BOM), F.lit(""))


def csv_records(content: Column | str) -> Column:
    """Non-blank records of a file, line ends removed, header first."""
    recs = F.regexp_extract_all(without_bom(content), F.lit(RECORD_PATTERN), 1)
    return F.filter(recs, lambda r: r != F.lit(""))


def csv_fields(record: Column | str) -> Column:
    """Fields of one record, quotes removed and ``""`` turned into ``"``."""
    rec = F.concat(F.lit(","), _col(record))
    quoted = F.regexp_extract_all(rec, F.lit(FIELD_PATTERN), 1)
    plain = F.regexp_extract_all(rec, F.lit(FIELD_PATTERN), 2)
    return F.zip_with(
        quoted,
        plain,
        lambda q, p: F.concat(F.replace(F.coalesce(q, F.lit("")), F.lit('""'), F.lit('"')), F.coalesce(p, F.lit(""))),
    )


def header_line(content: Column | str) -> Column:
    """Column names as a plain split of the first line (for header checks)."""
    first = F.regexp_extract(without_bom(content), r"^([^\n]*)", 1)
    first = F.regexp_replace(first, r"\r$", "")
    return F.split(first, ",", -1)


def missing_columns(header: Column, required: Sequence[str]) -> Column:
    """Required names absent from a header, in the order given."""
    return F.filter(F.array(*[F.lit(c) for c in required]), lambda c: ~F.array_contains(header, c))


@dataclass
class ParsedCsv:
    """Good records, quarantined records and rejected files of a delivery."""

    rows: DataFrame
    quarantine: DataFrame
    rejected: DataFrame


def parse_csv_files(
    files: DataFrame,
    required: Sequence[str],
    optional: Sequence[str] = (),
    carry: Sequence[str] = (),
    name_col: str = "file_name",
    content_col: str = "content",
    na_values: Sequence[str] = MISSING_TOKENS,
) -> ParsedCsv:
    """Parse a table of CSV files into one row per good record.

    ``rows`` has ``name_col``, the ``carry`` columns of the file, ``record_no``
    (1-based among non-blank records after the header) and one string column
    per required and optional name; a field equal to a missing token is null
    and an optional column absent from a file is null.
    """
    per_file = files.select(
        name_col, *carry, csv_records(content_col).alias("_recs")
    ).withColumn("_header", csv_fields(F.get(F.col("_recs"), 0)))
    per_file = per_file.withColumn(
        "_header", F.coalesce(F.col("_header"), F.array().cast("array<string>"))
    ).withColumn("_missing", missing_columns(F.col("_header"), required))

    rejected = per_file.where(F.size("_missing") > 0).select(
        name_col,
        *carry,
        F.col("_header").alias("columns"),
        F.col("_missing").alias("missing"),
        F.concat(F.lit("missing required column(s): "), F.array_join("_missing", ", ")).alias("error"),
    )

    good_files = per_file.where(F.size("_missing") == 0)
    records = good_files.select(
        name_col,
        *carry,
        "_header",
        F.posexplode(F.slice(F.col("_recs"), 2, 2147483646)).alias("_pos", "_raw"),
    ).select(
        name_col,
        *carry,
        "_header",
        (F.col("_pos") + 1).cast("int").alias("record_no"),
        "_raw",
        csv_fields("_raw").alias("_fields"),
    )
    ragged = (F.size("_fields") != F.size("_header")) | ~F.col("_raw").rlike(rf"\A{_RECORD}\z")
    quarantine = records.where(ragged).select(
        name_col,
        *carry,
        "record_no",
        F.size("_fields").alias("n_fields"),
        F.size("_header").alias("n_expected"),
        F.col("_raw").alias("record"),
    )

    def field(name: str) -> Column:
        pos = F.array_position(F.col("_header"), name) - 1
        return missing_to_null(F.get(F.col("_fields"), pos.cast("int")), na_values).alias(name)

    rows = records.where(~ragged).select(
        name_col, *carry, "record_no", *[field(c) for c in (*required, *optional)]
    )
    return ParsedCsv(rows=rows, quarantine=quarantine, rejected=rejected)


def parse_labelled_files(files: DataFrame, carry: Sequence[str] = ("kind",)) -> ParsedCsv:
    """Train or dev files: ``text, label`` required, ``source`` optional."""
    return parse_csv_files(files, LABELLED_COLUMNS, ("source",), carry)


def parse_test_files(files: DataFrame, carry: Sequence[str] = ()) -> ParsedCsv:
    """Test files: ``id, text`` required; ids become 64-bit integers (null when
    missing or not an integer)."""
    parsed = parse_csv_files(files, TEST_COLUMNS, (), carry)
    rows = parsed.rows.withColumn("id", F.col("id").try_cast("bigint"))
    return ParsedCsv(rows=rows, quarantine=parsed.quarantine, rejected=parsed.rejected)


def require_no_rejects(parsed: ParsedCsv) -> None:
    """Raise naming each file that lacks a required column (strict loading)."""
    bad = parsed.rejected.select("file_name", "error").collect()
    if bad:
        lines = "; ".join(f"{r['file_name']}: {r['error']}" for r in bad)
        raise ValueError(f"CSV files without required columns: {lines}")


def read_csv_folder(spark: SparkSession, path: str, name_col: str = "file_name") -> DataFrame:
    """Every file under ``path`` as one row: ``file_name, content``."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias(name_col), F.col("value").alias("content")
    )


# Options that make Spark's CSV writer and reader lossless for free text:
# quotes doubled, no trimming, multi-line records, empty string kept apart
# from null on write.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "lineSep": "\n",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "inferSchema": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def write_text_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] | None = None,
    single_file: bool = False,
    columns: Sequence[str] | None = None,
) -> None:
    """Write a headed CSV folder, overwriting; no index column is added.

    ``order_by`` sorts the rows of each part; ``single_file`` writes one part,
    for tables of bounded size such as debug subsets.  ``columns`` picks the
    written columns after sorting, so a sort key need not be written.
    """
    out = df.coalesce(1) if single_file else df
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    if columns:
        out = out.select(*columns)
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_text_csv(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a headed CSV folder written by :func:`write_text_csv`, all strings,
    binding columns by header name."""
    df = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    if columns:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"CSV at {path} lacks column(s): {', '.join(missing)}")
        df = df.select(*columns)
    return df


def write_csv_file(df: DataFrame, path: str, order_by: Sequence[str], columns: Sequence[str]) -> None:
    """Write one headed CSV file named ``path``, overwriting, its records in
    the order of ``order_by``.

    Records are sorted and formatted in distributed parts beside the file.
    Its file system joins the parts, without moving their bytes where it can,
    and the finished file takes its name in one step.
    """
    spark = df.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    work = f"{path}.parts-{uuid.uuid4().hex}"
    plain = {**CSV_WRITE_OPTIONS, "header": "false"}
    df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).select(*columns).write.options(**plain).csv(f"{work}/records")
    folder = hadoop.fs.Path(f"{work}/records")
    fs = folder.getFileSystem(conf)
    parts = sorted((s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-") and s.getLen()),
                   key=lambda p: p.getName())
    whole = hadoop.fs.Path(f"{work}/whole")
    out = fs.create(whole)
    out.write(bytearray((",".join(columns) + "\n").encode()))
    try:
        if parts and fs.getScheme() == "hdfs":
            out.close()
            gathered = spark.sparkContext._gateway.new_array(hadoop.fs.Path, len(parts))
            for i, part in enumerate(parts):
                gathered[i] = part
            fs.concat(whole, gathered)
        else:
            for part in parts:
                source = fs.open(part)
                hadoop.io.IOUtils.copyBytes(source, out, 1 << 20, False)
                source.close()
    finally:
        out.close()
    replace = spark.sparkContext._gateway.new_array(hadoop.fs.Options.Rename, 1)
    replace[0] = hadoop.fs.Options.Rename.OVERWRITE
    hadoop.fs.FileContext.getFileContext(whole.toUri(), conf).rename(whole, hadoop.fs.Path(path), replace)
    fs.delete(hadoop.fs.Path(work), True)  # made above


def read_csv_file(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The records of one file from :func:`write_csv_file` with ``record_no``,
    from 1 in file order; missing values are null."""
    # A file with line breaks in its fields is one partition, so rows are numbered as they stand.
    rows = read_text_csv(spark, path, columns).select(*[missing_to_null(c).alias(c) for c in columns])
    return rows.withColumn("record_no", F.monotonically_increasing_id() + 1)


def load_csv(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = LABELLED_COLUMNS,
    optional: Sequence[str] = (),
    na_values: Sequence[str] = MISSING_TOKENS,
    strict: bool = True,
) -> DataFrame:
    """Read every headed CSV file under ``path`` into one row per record.

    Columns bind by each file's header; fields equal to a missing token are
    null (with ``na_values=()`` only the empty field is); ``row_pos`` gives
    file order (file name, then record number).  A missing path is an error;
    with ``strict`` so is a file lacking a required column.
    """
    from textloom.operators.ordering import global_positions
    from textloom.session import path_exists

    if not path_exists(spark, path):
        raise FileNotFoundError(f"no CSV file or folder at {path}")
    na = list(na_values) if na_values else [""]
    parsed = parse_csv_files(read_csv_folder(spark, path), required, optional, (), na_values=na)
    if strict:
        require_no_rejects(parsed)
    return global_positions(parsed.rows, ["file_name", "record_no"], "row_pos")

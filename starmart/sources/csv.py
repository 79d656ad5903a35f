"""CSV scan, CSV sink and landing of raw CSV exports into the raw zone.

Landing keeps rows and field text, not bytes: each export is read as all-string
CSV and written back with a header, so a dataset may be split over many part
files and still be read with ``header=True``.  Only file names (never rows) are
brought to the Spark driver.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator

from pyspark import RDD
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.sources.replace import replace_table
from starmart.sources.zones import hadoop_path, zone_path

# Dialect shared by every CSV this library reads and writes: RFC 4180 quoting
# (a quote inside a quoted field is doubled) and no trimming of blanks.
CSV_DIALECT = {"quote": '"', "escape": '"'}

# Wall-clock timestamp text written by ``write_csv``.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Stands for a quoted empty field while a file is read; Spark would make it null.
EMPTY_TEXT = "\x00\x01quoted empty field\x01\x00"

# Records per landed file of an export whose records span lines.
SPANNING_RECORDS_PER_FILE = 1_000_000

# Bytes of a file of such records that one task reads.
SPANNING_BYTES_PER_TASK = 32 << 20

# The end of a quoted field, and a line that leaves one open.  A quote opens a field only as its first character.
CLOSED = re.compile(r'(?:[^"]|"")*+"')
LEFT_OPEN = re.compile(r'(?:(?>"(?:[^"]|"")*+"[^,]*+|(?!")[^,]*+),)*+"(?:[^"]|"")*+\Z')


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             infer: bool = True, **options) -> DataFrame:
    """Header CSV scan.  With ``schema`` no inference pass is made.

    Type inference reads the data once more and depends on it: one bad value
    turns a whole column into string.  Pass ``schema`` in production.
    """
    r = spark.read.option("header", True).options(**CSV_DIALECT)
    if schema is not None:
        r = r.schema(schema)
    else:
        r = r.option("inferSchema", infer)
    return r.options(**options).csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    """Header CSV sink; values are written exactly (no trimming), NULL as an empty field."""
    (df.write.mode(mode)
       .option("header", True)
       .options(**CSV_DIALECT)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("timestampNTZFormat", TIMESTAMP_TEXT_FORMAT)
       .options(**options)
       .csv(path))


def _open_after(line: str, inside: bool) -> bool:
    """Whether a quoted field is open after ``line``, given whether one is open before it."""
    if '"' not in line:
        return inside
    if inside:
        end = CLOSED.match(line)
        if end is None:
            return True
        line = "." + line[end.end():]       # what follows a closing quote opens no field
    return LEFT_OPEN.match(line) is not None


def _piece_states(lines: Iterable[tuple[int, str]]) -> Iterator[tuple[bool, bool, bool]]:
    """Whether this piece begins a file, and whether a quoted field is open at its end: if none, and if one is at its start."""
    first, after_closed, after_open = False, False, True
    for at, line in lines:
        first |= at == 0
        after_closed, after_open = _open_after(line, after_closed), _open_after(line, after_open)
    yield first, after_closed, after_open


def _record_end(lines: Iterable[tuple[int, str]]) -> Iterator[tuple[list[str], bool]]:
    """The lines that end the record open at the start of this piece, and whether it does end here."""
    head: list[str] = []
    for _, line in lines:
        head.append(line)
        if not _open_after(line, True):
            yield head, True
            return
    yield head, False


def spanning_records(spark: SparkSession, path: str) -> RDD[str]:
    """The CSV records of the files at ``path``, line breaks in quoted fields included, without the headers.

    Each file is read in pieces by many tasks.  A first pass finds the pieces that
    begin inside a record; only the ends of those records come to the Spark driver.
    """
    sc = spark.sparkContext
    lines = sc.newAPIHadoopRDD(
        "org.apache.hadoop.mapreduce.lib.input.TextInputFormat", "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text", conf={
            "mapreduce.input.fileinputformat.inputdir": re.sub(r"([\\,])", r"\\\1", path),
            "mapreduce.input.fileinputformat.split.maxsize": str(SPANNING_BYTES_PER_TASK),
            "textinputformat.record.delimiter": "\n"})
    begins_inside, inside = [], False
    for first, after_closed, after_open in lines.mapPartitions(_piece_states).collect():
        begins_inside.append(inside and not first)
        inside = after_open if begins_inside[-1] else after_closed
    cut = [i for i, x in enumerate(begins_inside) if x]
    rest: dict[int, list[str]] = {}         # per piece, the lines after it that end its last record
    for i, (head, ended) in reversed(list(zip(cut, sc.runJob(lines, _record_end, cut) if cut else []))):
        rest[i - 1] = head if ended else head + rest.get(i, [])

    def records(piece: int, rows: Iterable[tuple[int, str]]) -> Iterator[str]:
        skip, inside, header, held = begins_inside[piece], begins_inside[piece], False, []
        for at, line in rows:
            header |= at == 0
            inside = _open_after(line, inside)
            if not skip:
                held.append(line)
            if not inside:
                if held and not header:
                    yield "\n".join(held)
                skip, header, held = False, False, []
        if held and not header:
            yield "\n".join(held + rest.get(piece, []))

    return lines.mapPartitionsWithIndex(records)


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV scan that keeps every field exactly as it is, line breaks included.

    All columns are strings.  An empty field is null and a pair of quotes is an
    empty text.  Records may span lines; a large file is still read by many tasks.
    """
    # With a fixed line end Spark leaves the line breaks inside fields alone.  In files whose lines end in
    # carriage return and line feed, the former then sticks to the last field and to its name.
    exact = {"multiLine": True, "lineSep": "\n", "emptyValue": EMPTY_TEXT}
    schema = read_csv(spark, path, infer=False, **exact).schema
    df = spark.read.schema(schema).options(**CSV_DIALECT, **exact).csv(spanning_records(spark, path))
    fields = []
    for name in df.columns:
        c = df[f"`{name}`"]
        if name.endswith("\r"):
            c = F.when(c != "\r", F.regexp_replace(c, "\r$", ""))
        fields.append(F.when(c == EMPTY_TEXT, "").otherwise(c).alias(name.removesuffix("\r")))
    return df.select(*fields)


def list_landable(spark: SparkSession, src: str) -> list[str]:
    """Names of the top-level files of ``src`` ending in lower-case ``.csv``.

    Sub-folders and other extensions (``.CSV`` included) are skipped.  Raises if
    the folder is missing or holds no such file, and for names that start with
    ``_`` or ``.``: Spark reads such files as empty, so they must be renamed.
    """
    fs, path = hadoop_path(spark, src)
    if not fs.exists(path) or not fs.getFileStatus(path).isDirectory():
        raise FileNotFoundError(f"source folder not found: {src}")
    names = sorted(
        st.getPath().getName() for st in fs.listStatus(path)
        if st.isFile() and st.getPath().getName().endswith(".csv")
    )
    hidden = [n for n in names if n.startswith(("_", "."))]
    if hidden:
        raise ValueError(f"rename these files, Spark does not read names that start with _ or .: {hidden}")
    if not names:
        raise FileNotFoundError(f"no .csv file in {src}")
    return names


def land_csv(spark: SparkSession, src: str, raw_root: str, multi_line: bool | Collection[str] = False,
             names: Collection[str] | None = None) -> DataFrame:
    """Land the top-level ``*.csv`` files of ``src``, or those in ``names``, into ``raw_root/<file name>``.

    An earlier copy of the same name is replaced once the new one is complete.
    Returns ``(file_name, n_rows)`` with the data rows of each file, header
    excluded, counted while writing.  ``multi_line`` (True, or the names of some
    files) keeps quoted line breaks and quoted empty fields.
    A name that is missing from ``src`` raises before anything is written.
    """
    found = list_landable(spark, src)
    missing = sorted(set(names or ()) - set(found))
    if missing:
        raise FileNotFoundError(f"not in {src}: {', '.join(missing)}")
    results = []
    for i, name in enumerate(found if names is None else sorted(set(names))):
        path, options = f"{src.rstrip('/')}/{name}", {}
        if multi_line is True or (multi_line and name in multi_line):
            df, options = read_text_csv(spark, path), {"maxRecordsPerFile": SPANNING_RECORDS_PER_FILE}
        else:
            df = read_csv(spark, path, infer=False)
        obs = Observation(f"land_{i}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("n_rows"))
        replace_table(spark, zone_path(raw_root, name), lambda folder: write_csv(counted, folder, **options))
        results.append((name, int(obs.get["n_rows"])))
    return spark.createDataFrame(results, "file_name string, n_rows bigint")

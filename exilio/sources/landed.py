"""Reading landed extracts: typed CSV files, zip archives of CSV files, Parquet tables.

Every reader binds columns to a dataset's fixed schema by position, so a header
that differs from the registry never shifts or drops a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from exilio.sources.datasets import Dataset

_WHOLE_NUMBER = r"^\s*[+-]?[0-9]+\s*$"


def bind_by_position(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Rename and cast ``df``'s columns to the dataset's columns, by position.

    Missing trailing columns become NULL; extra columns are dropped.
    """
    out = []
    for i, (name, kind) in enumerate(dataset.columns):
        src = F.col(f"`{df.columns[i]}`") if i < len(df.columns) else F.lit(None)
        out.append(src.cast(kind).alias(name))
    return df.select(*out)


def read_landed_table(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    """A landed Parquet extract ``<folder>/<table>.parquet``, bound to the registry."""
    return bind_by_position(spark.read.parquet(f"{folder}/{dataset.table}.parquet"), dataset)


def _lines_in_quotes(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines that start or end a quoted field over several lines: escaped quotes come in pairs, so their quotes are odd."""
    lines = spark.read.text(paths if isinstance(paths, str) else list(paths))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return lines.where(F.contains("value", F.lit('"')) & (quotes % 2 == 1))


def spans_lines(spark: SparkSession, paths: str | Sequence[str]) -> bool:
    """Whether any quoted field in the files spans a line break: a parallel text scan that stops at the first."""
    return _lines_in_quotes(spark, paths).limit(1).count() > 0


def _read_by_file(spark: SparkSession, paths: str | Sequence[str], multiline: bool | None, schema: StructType,
                  **options: str) -> DataFrame:
    """CSV files, each read whole or in splits: whole if ``multiline``, or by default if one of its fields spans lines."""
    def read(files: str | Sequence[str], whole: bool) -> DataFrame:
        return (spark.read.schema(schema).option("header", True).option("enforceSchema", True).option("multiLine", whole)
                .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE").options(**options)
                .csv(files if isinstance(files, str) else list(files)))

    if multiline is not None:
        return read(paths, multiline)
    found = _lines_in_quotes(spark, paths).select(F.input_file_name()).distinct().collect()
    if not found:
        return read(paths, False)
    whole = {unquote(row[0]) for row in found}
    every = spark.read.text(paths if isinstance(paths, str) else list(paths)).inputFiles()
    others = sorted({unquote(path) for path in every} - whole)
    return read(sorted(whole), True).unionByName(read(others, False)) if others else read(sorted(whole), True)


def read_csv(spark: SparkSession, paths: str | Sequence[str], dataset: Dataset,
             multiline: bool | None = None) -> DataFrame:
    """Typed, headered CSV with quoted multi-line fields and doubled-quote escaping.

    The header is skipped and columns bind by position. A cell that does not
    parse as its type (``..``, ``12.0``, out of range) and an empty field are NULL.
    A multi-line read keeps quoted line breaks inside one value but makes a file
    a single split; by default (``multiline=None``) only those files are read so
    that have such a field, and all others in parallel splits.
    """
    return _read_by_file(spark, paths, multiline, dataset.schema)


def read_csv_with_text(spark: SparkSession, paths: str | Sequence[str], dataset: Dataset,
                       multiline: bool | None = None) -> DataFrame:
    """As :func:`read_csv`, with ``_text`` and ``_file``.

    ``_text`` is the whole record as landed if any of its cells does not parse
    as its type, else NULL; ``_file`` is where it comes from.
    """
    schema = StructType([*dataset.schema, StructField("_text", StringType())])
    found = _read_by_file(spark, paths, multiline, schema, columnNameOfCorruptRecord="_text")
    return found.withColumn("_file", F.input_file_name())


def list_files(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """Files directly in ``folder`` matching ``glob``, listed by Spark (object stores too)."""
    try:
        listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
                   .load(folder).select("path"))
    except Exception as exc:  # an empty or missing folder lists as an error
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return []
        raise
    # Spark lists encoded URIs, but reads paths as they are written
    return sorted(unquote(path) for path in listing.inputFiles())


ZIP_MEMBER_SCHEMA = "archive string, member string"
ZIP_RECORD_SCHEMA = "archive string, member string, line long, record string"


def _zip_members(exclude: str):
    """Task listing the data members of each archive from its central directory.

    A closure over stdlib, pandas and pyarrow only, so it ships to Python
    workers by value. Archives are opened by path through pyarrow's
    filesystem layer (local, HDFS, object stores) and never read whole.
    """
    import zipfile
    from urllib.parse import quote

    import pandas as pd
    from pyarrow import fs

    def run(batches):
        for batch in batches:
            archives, members = [], []
            for path in batch["path"]:
                filesystem, inner = fs.FileSystem.from_uri(quote(path, safe=":/@"))
                with filesystem.open_input_file(inner) as fh, zipfile.ZipFile(fh) as archive:
                    names = archive.namelist()
                    if "[Content_Types].xml" in names:
                        raise ValueError(f"workbook archive, not CSV files: {path}")
                    for member in names:
                        lower = member.lower()
                        if lower.endswith(".csv") and not (exclude and exclude.lower() in lower):
                            archives.append(path)
                            members.append(member)
            if members:
                yield pd.DataFrame({"archive": archives, "member": members})
    return run


def quote_stays_open(line: str, inside: bool) -> bool:
    """Does a quoted CSV field go on after ``line``? ``inside``: it began in one.

    A quote opens a field only where the field starts; two in a row inside one are text.
    """
    at = 0
    while True:
        if inside:
            at = line.find('"', at)
            if at < 0:
                return True
            inside, at = line[at + 1:at + 2] == '"', at + 1 + (line[at + 1:at + 2] == '"')
        elif at == 0 and line[:1] == '"':
            inside, at = True, 1
        else:
            at = line.find(',"', at)
            if at < 0:
                return False
            inside, at = True, at + 2


def line_is_record(block: bytes) -> bool:
    """Whether every line of ``block``, which starts with a record, is one CSV record. No, if only a look at each line can tell.

    Looks at all quotes at once: if each one that should open a field follows a
    comma, a line break or its twin, every second quote closes what the last opened.
    """
    import numpy as np

    if block.startswith((b"\n", b"\r")) or b"\n\n" in block or b"\n\r" in block or block.count(b"\r") != block.count(b"\r\n"):
        return False
    text = np.frombuffer(b"\n" + block, np.uint8)
    quotes = np.flatnonzero(text == ord('"'))
    before = text[quotes[::2] - 1]
    if len(quotes) % 2 or not ((before == ord(",")) | (before == ord("\n")) | (before == ord('"'))).all():
        return False
    return not len(quotes) or not (np.searchsorted(quotes, np.flatnonzero(text == ord("\n"))) % 2).any()


def _member_text(block_bytes: int):
    """Task that decompresses archive members and cuts them where a record ends.

    A block of many records, one a line, is one row; a record of any other
    block is a row of its own (``single``). ``line`` is the number of the
    first record. The member's header becomes a marker row (line 0, no text)
    so an empty member still counts.
    """
    import io
    import zipfile
    from urllib.parse import quote

    import pandas as pd
    from pyarrow import fs

    def run(batches):
        for batch in batches:
            for path, member in zip(batch["archive"], batch["member"]):
                def rows(lines, texts, single, path=path, member=member):
                    return pd.DataFrame({"archive": path, "member": member, "line": lines, "text": texts, "single": single})

                yield rows([0], pd.Series([None], dtype=object), True)
                filesystem, inner = fs.FileSystem.from_uri(quote(path, safe=":/@"))
                with filesystem.open_input_file(inner) as fh, zipfile.ZipFile(fh) as archive, archive.open(member) as raw:
                    rest, n, more = b"", -1, True
                    while more:
                        # what has no end yet is read on in ever larger steps, so that it is not searched too often
                        more = raw.read(max(block_bytes, len(rest)))
                        block = rest + more
                        end = block.rfind(b"\n") + 1 if more else len(block)
                        block, rest = block[:end], block[end:]
                        if more and end and n >= 0 and line_is_record(block):
                            yield rows([n + 1], [block.decode().removesuffix("\n").removesuffix("\r")], False)
                            n += block.count(b"\n")
                            continue
                        text = block.decode()
                        lines, records, pending, inside = [], [], "", False
                        for line in io.StringIO(text.removeprefix("\ufeff") if n < 0 else text, newline=""):
                            pending += line
                            inside = quote_stays_open(line, inside)
                            # blank lines are no records, as in CSV files
                            if not inside and (n < 0 or pending.strip("\r\n")):
                                n += 1
                                if n:
                                    lines.append(n)
                                    records.append(pending.rstrip("\n").rstrip("\r"))
                            if not inside:
                                pending = ""
                        if more:
                            rest = pending.encode() + rest
                        elif pending:
                            lines.append(n + 1)
                            records.append(pending.rstrip("\n").rstrip("\r"))
                        if records:
                            yield rows(lines, records, True)
    return run


def read_zipped_records(spark: SparkSession, paths: str | Sequence[str], exclude: str = "footnotes",
                        block_bytes: int = 1 << 20, max_tasks: int = 10_000) -> DataFrame:
    """Records of every CSV member of landed zip archives.

    Members whose name does not end in ``.csv`` or contains ``exclude`` (case
    insensitive) are skipped; all other members are read, each without its
    header line, which becomes a marker row with ``line`` 0 and no fields.
    An archive holding ``[Content_Types].xml`` is a workbook and fails the job
    with "workbook archive, not CSV files". The archive listing is Spark's, the
    file content is never loaded whole: a first pass reads each archive's
    central directory, then one task for every member decompresses it. It hands
    on blocks of about ``block_bytes``, which all tasks cut into records.
    """
    listing = (spark.read.format("binaryFile")
               .load(paths if isinstance(paths, str) else list(paths))
               .select("path"))
    members = listing.mapInPandas(_zip_members(exclude), ZIP_MEMBER_SCHEMA)
    # an explicit partition count (one per member, capped) is kept as is by
    # adaptive execution, which would otherwise pack the tiny member list into
    # a single task
    tasks = max(1, min(members.count(), max_tasks))
    members = members.repartitionByRange(tasks, F.col("archive"), F.col("member"))
    blocks = (members.mapInPandas(_member_text(block_bytes), "archive string, member string, line long, text string, single boolean")
              .repartition("archive", "member", "line"))
    records = F.when(F.col("single"), F.array("text")).otherwise(F.split("text", "\r?\n"))
    return (blocks.select("archive", "member", "line", F.posexplode(records).alias("_at", "record"))
            .select("archive", "member", (F.col("line") + F.col("_at")).alias("line"), "record"))


def _parse_cell(text: Column, kind: str) -> Column:
    if kind in ("int", "long"):
        return F.when(text.rlike(_WHOLE_NUMBER), F.trim(text).try_cast(kind))
    return text


def bind_records(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Typed rows of a dataset from CSV record text, binding fields by position.

    Fields are parsed by Spark's CSV parser (quotes, doubled-quote escapes,
    empty field as NULL). Counts parse as whole numbers in range (a leading
    space is allowed); anything else is NULL. Short records are NULL-padded,
    extra fields dropped.
    """
    ddl = ", ".join(f"`f{i}` STRING" for i in range(len(dataset.columns)))
    fields = F.from_csv(F.col("record"), ddl, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    parsed = records.select(fields.alias("_f"))
    cols = [_parse_cell(F.col("_f")[f"f{i}"], kind).alias(name)
            for i, (name, kind) in enumerate(dataset.columns)]
    return parsed.select(*cols)

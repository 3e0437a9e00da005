"""Access to the raw tables of one source directory.

A source directory holds one dataset per table (``movies``, ``ratings``,
``tags``, ``links``, ``genre_quotas``), as Parquet (``<name>.parquet``) or as
CSV with a header row (``<name>.csv``). Every read is lazy: nothing is scanned
until an action runs, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.sources.schemas import SCHEMAS

FORMAT_SETTING = "spark.reelframe.format"
MULTI_LINE_SETTING = "spark.reelframe.csv.multiLine"

# Stands for an empty CSV cell while it is read; no text is equal to it.
NULL_MARK = "\x00\x01null\x01\x00"


class RawTables:
    """Lazy readers for the raw tables under ``source_dir``.

    ``fmt`` is ``"parquet"`` or ``"csv"``; it defaults to the session setting
    ``spark.reelframe.format``, else Parquet. CSV is read with ``"`` as both
    quote and escape character, so doubled quotes inside a quoted title
    survive, and without trimming, so trailing spaces are kept. An empty cell is
    null, a pair of quotes an empty text. ``mode`` is
    the CSV reader's handling of malformed rows: ``PERMISSIVE`` (default; a
    malformed cell becomes null and the row is kept for validation to
    quarantine), ``DROPMALFORMED`` or ``FAILFAST``. ``multi_line`` allows line
    breaks inside quoted cells, at the cost of reading each file in one task; it
    defaults to the session setting ``spark.reelframe.csv.multiLine``, else false.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        fmt: str | None = None,
        mode: str = "PERMISSIVE",
        multi_line: bool | None = None,
    ):
        fmt = fmt or spark.conf.get(FORMAT_SETTING, "parquet")
        if fmt not in ("parquet", "csv"):
            raise ValueError(f"unsupported format {fmt!r}")
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.fmt = fmt
        self.mode = mode
        if multi_line is None:
            multi_line = spark.conf.get(MULTI_LINE_SETTING, "false").lower() == "true"
        self.multi_line = multi_line

    def path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.{self.fmt}"

    def _reader(self):
        reader = self.spark.read
        if self.fmt == "csv":
            reader = reader.options(
                header=True,
                quote='"',
                escape='"',
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
                # the reader puts this mark into empty cells and then takes it for
                # null; with the default mark, "" would count as null too
                nullValue=NULL_MARK,
                emptyValue="",
                multiLine=self.multi_line,
                mode=self.mode,
            )
        return reader

    def read(self, name: str, files: list[str] | None = None) -> DataFrame:
        """Read a table, or some of its files, with its declared schema (no inference)."""
        reader = self._reader().schema(SCHEMAS[name])
        return reader.format(self.fmt).load(files or self.path(name))

    def read_inferred(self, name: str) -> DataFrame:
        """Read a table taking column names and types from the file itself."""
        reader = self._reader()
        if self.fmt == "csv":
            reader = reader.option("inferSchema", True)
        return reader.format(self.fmt).load(self.path(name))

    @property
    def movies(self) -> DataFrame:
        return self.read("movies")

    @property
    def ratings(self) -> DataFrame:
        return self.read("ratings")

    @property
    def tags(self) -> DataFrame:
        return self.read("tags")

    @property
    def links(self) -> DataFrame:
        return self.read("links")

    @property
    def genre_quotas(self) -> DataFrame:
        return self.read("genre_quotas")

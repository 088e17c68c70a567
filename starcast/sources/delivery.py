"""Readers and parsers for raw deliveries: headerless, unquoted, '::'-delimited text files.

Files are read as plain text lines. The CSV reader would skip blank lines, which must be accounted
for, and would corrupt titles that contain quotes or backslashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    split,
    url_decode,
    when,
    xxhash64,
)

from starcast.operators.ranking import add_row_number
from starcast.sources import files
from starcast.sources.tables import RATING_COLUMNS

SEPARATOR = "::"

# Field formats. Spaces around a number are ignored, and 18 digits always fit a BIGINT.
INTEGER_PATTERN = " *[0-9]{1,18} *"
DECIMAL_PATTERN = r" *-?[0-9]+(?:\.[0-9]+)? *"
ANY_FIELD_PATTERN = "[^:]*+(?::(?!:)[^:]*+)*+"
RATING_LINE_PATTERN = rf"\A{SEPARATOR.join([INTEGER_PATTERN, INTEGER_PATTERN, ANY_FIELD_PATTERN, ANY_FIELD_PATTERN])}\z"

# Hidden files that are safe to ignore: markers, checksums, writer logs and incomplete uploads.
METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|_temporary|_spark_metadata|.*\.(crc|tmp)")


class UnreadableFilesError(ValueError):
    """Raised for input files that Spark would silently skip, listed in `paths`."""

    def __init__(self, paths: Iterable[str]):
        self.paths = sorted(paths)
        super().__init__(
            f"names that start with '_' or '.' cannot be read; rename {self.paths}"
        )


def find_unreadable_files(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Return the `list_hidden_files` entries that may contain data, excluding known metadata."""
    hidden = files.list_hidden_files(spark, path).items()
    return {
        name: status
        for name, status in hidden
        if not METADATA_FILE_PATTERN.fullmatch(name.split("/")[-1])
    }


def check_no_hidden_files(spark: SparkSession, path: str) -> None:
    """Raise `UnreadableFilesError` if `path` has hidden files that may contain data."""
    if unreadable := find_unreadable_files(spark, path):
        raise UnreadableFilesError(unreadable)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a `line` column. `path` may be a file, a folder tree or a glob."""
    check_no_hidden_files(spark, path)
    return spark.read.schema("line STRING").text(path, recursiveFileLookup=True)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their `file_name` and a global `line_no`, ordering files by path."""
    with_metadata = read_lines(spark, path).select(
        "line",
        source_file_name().alias("file_name"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("read_order"),
    )
    numbered = add_row_number(
        with_metadata, ["file_path", "file_block_start", "read_order"], "line_no"
    )
    return numbered.select("line_no", "file_name", "line")


def source_file_name() -> Column:
    """Return the decoded name of each row's source file, which Spark reports percent-encoded."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))


def fingerprint(spark: SparkSession, path: str) -> int | None:
    """Return a hash that changes when a file at `path` is added, removed or rewritten."""
    listing = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return listing.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[
        0
    ]


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into the four typed rating columns, plus `n_fields` and `accepted`.

    A line is accepted if it has four fields and both ids are valid. A malformed rating or
    timestamp becomes null, as the line still records that the user saw the movie. The typed
    columns of rejected lines are undefined.
    """
    # Exploding a one-element array stops Spark from re-evaluating the split in every filter.
    with_fields = lines.withColumn("_fields", explode(array(split("line", SEPARATOR))))
    fields = col("_fields")
    return with_fields.withColumns(
        {
            "user_id": get(fields, 0).try_cast("long"),
            "movie_id": get(fields, 1).try_cast("long"),
            "rating": _parse_number(get(fields, 2), DECIMAL_PATTERN, "double"),
            "rated_at": _parse_number(get(fields, 3), INTEGER_PATTERN, "long"),
            "n_fields": size(fields),
            "accepted": col("line").rlike(RATING_LINE_PATTERN),
        }
    ).drop("_fields")


def accepted_ratings(lines: DataFrame) -> DataFrame:
    """Parse `lines` and return the accepted rows as typed ratings."""
    return parse_rating_lines(lines).filter("accepted").select(RATING_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rows of `lines` that do not match the rating format, unchanged."""
    return lines.filter(~col("line").rlike(RATING_LINE_PATTERN))


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line` into `movie_id`, `title` and `genres`.

    Lines are split on the first two separators only, and missing text fields default to empty
    strings. A malformed id becomes null; text fields are preserved verbatim.
    """
    fields = split("line", SEPARATOR, 3)
    return lines.withColumns(
        {
            "movie_id": _parse_number(get(fields, 0), INTEGER_PATTERN, "long"),
            "title": coalesce(get(fields, 1), lit("")),
            "genres": coalesce(get(fields, 2), lit("")),
        }
    )


def _parse_number(field: Column, pattern: str, data_type: str) -> Column:
    return when(field.rlike(rf"\A{pattern}\z"), field.try_cast(data_type))

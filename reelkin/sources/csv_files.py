"""Read folders of CSV files that have a header row and one record per line."""

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    struct,
    substr,
    url_decode,
    when,
)

from reelkin.sources.location import FolderPath

# Matches a quoted, unquoted or empty field and its trailing comma, anchored to the previous match.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,"][^,]*+|),'


def read_csv_folder(
    spark: SparkSession, folder: FolderPath, columns: Sequence[str]
) -> DataFrame:
    """Read all non-blank data lines, parsing their leading fields into string ``columns``.

    Empty and missing fields are null. ``misshapen_line`` holds the raw text of a malformed line:
    one with too few fields, any number of extra fields, or invalid quoting. ``origin`` is a sort
    key that orders lines by file path, then by position within the file.
    """
    # Spark's CSV parser fails on lines over its column limit. Use it only to skip headers, with a
    # delimiter that never occurs in the data, and split the fields with a regex.
    csv_options = {"header": "true", "sep": f"\1{uuid.uuid4().hex}", "quote": ""}
    reader = spark.read.schema("line string").options(
        **csv_options, recursiveFileLookup="true"
    )
    # The path is a URI, so escape plus signs to stop url_decode from turning them into spaces.
    file_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    origin = struct(
        file_path.alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
    )
    fields = regexp_extract_all(concat("line", lit(",")), lit(_FIELD_PATTERN))
    lines_df = reader.csv(os.fspath(folder)).withColumns(
        {"fields": fields, "origin": origin}
    )
    is_well_formed = (size("fields") == len(columns)) & (
        array_join("fields", ",") == col("line")
    )
    return lines_df.select(
        *(
            _unquote(get("fields", index)).alias(name)
            for index, name in enumerate(columns)
        ),
        when(~is_well_formed, col("line")).alias("misshapen_line"),
        "origin",
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )

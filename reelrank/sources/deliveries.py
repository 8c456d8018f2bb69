"""Read delivered CSV files line by line so that a malformed line cannot corrupt other records.

A delivery is a single file, or a ``file_name=<name>`` partition directory that holds a large file
split into part files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.dataset import file_stream

_LINE_SCHEMA = "line string"
_FILE_PARTITION_PREFIX = "file_name="

# Spark strips the byte-order mark (BOM) from the first line of a file, and any line may come first
# in a part file. Part files therefore prefix a leading BOM with an escape character.
_ESCAPE, _MARK = "\x1b", "\ufeff"

# Spark writes an empty partition value as the Hive default partition. To keep names unambiguous,
# add a suffix to the empty name, the default partition name and any name ending in that suffix.
_NO_NAME = "__HIVE_DEFAULT_PARTITION__"
_END_SIGN = "~"


def _unescape(text: Column) -> Column:
    decoded = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)


def _select_line_columns(raw_lines: DataFrame, *columns: Column) -> DataFrame:
    """Select the decoded ``file_name``, the given columns and the unescaped ``line``."""
    path_tail, line = F.col("tail"), F.col("line")
    is_part_file = path_tail.startswith(_FILE_PARTITION_PREFIX)
    parent_dir = F.substring_index(path_tail, "/", 1)
    stripped_dir = F.left(
        parent_dir, F.length(parent_dir) - parent_dir.endswith(_END_SIGN).cast("int")
    )
    # Decode twice: the path is URL-encoded, and the partition value in it was already escaped.
    partition_value = _unescape(
        _unescape(F.substr(stripped_dir, F.lit(len(_FILE_PARTITION_PREFIX) + 1)))
    )
    file_name = F.when(is_part_file, partition_value).otherwise(
        _unescape(F.substring_index(path_tail, "/", -1))
    )
    is_escaped = line.startswith(_ESCAPE) & is_part_file & _has_marker_prefix(line)
    dir_and_file = F.substring_index("_metadata.file_path", "/", -2)
    lines_with_path = raw_lines.select(dir_and_file.alias("tail"), "line", *columns)
    unescaped_line = F.when(is_escaped, F.substr(line, F.lit(2))).otherwise(line)
    return lines_with_path.select(
        file_name.alias("file_name"),
        *lines_with_path.columns[2:],
        unescaped_line.alias("line"),
    )


def _has_marker_prefix(line: Column) -> Column:
    return line.contains(_MARK) & line.rlike(rf"\A{_ESCAPE}*+{_MARK}")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines under ``folder`` as ``file_name, line_no, line``.

    ``line_no`` is a sort key that preserves line order within a file. It is not a sequential
    number, which would require processing each file in a single task.
    """
    raw_lines = spark.read.schema(_LINE_SCHEMA).text(folder, recursiveFileLookup=True)
    sort_key = F.struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    return _select_line_columns(raw_lines, sort_key.alias("line_no"))


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of files arriving in ``folder`` as ``file_name, line``."""
    raw_lines = file_stream(spark, _LINE_SCHEMA).text(folder, recursiveFileLookup=True)
    return _select_line_columns(raw_lines)


def restore_files(lines: DataFrame, folder: str) -> None:
    """Write archived lines back out as deliveries so that they can be reingested.

    There is no shuffle, so each delivery keeps the line order of the archive.
    """
    file_name = F.col("file_name")
    line = F.col("line")
    needs_suffix = file_name.isin("", _NO_NAME) | file_name.endswith(_END_SIGN)
    escaped_lines = lines.select(
        F.when(needs_suffix, F.concat(file_name, F.lit(_END_SIGN)))
        .otherwise(file_name)
        .alias("file_name"),
        F.when(_has_marker_prefix(line), F.concat(F.lit(_ESCAPE), line))
        .otherwise(line)
        .alias("line"),
    )
    escaped_lines.write.partitionBy("file_name").text(folder)

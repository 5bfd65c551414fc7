"""Reader for labelled tweets: headerless ISO-8859-1 CSV with six fields and one record per line.

Spark's CSV parser silently repairs stray quotes, so each line is first validated against the strict format.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    decode,
    endswith,
    from_csv,
    length,
    lit,
    replace,
    substr,
    when,
)
from pyspark.sql.types import StructField, StructType

from feedtide.functions.columns import pushdown_barrier
from feedtide.schemas import LABELLED_LINE, TEXT

ENCODING = "ISO-8859-1"

_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "unconverted"}
_SCHEMA_WITH_CORRUPT_RECORD = StructType(
    [*LABELLED_LINE, StructField("unconverted", TEXT)]
)
# The parser drops some NUL characters, so they are replaced during parsing by a placeholder outside ISO-8859-1.
_NUL, _NUL_STAND_IN = "\0", "\u2400"

_NUMBER_FIELD_PATTERN = r'"(?:[+-]?\d++)?"|(?:[+-]?\d++)?'
_TEXT_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = r"\A{}\z".format(
    ",".join(
        f"(?:{_TEXT_FIELD_PATTERN if field.dataType == TEXT else _NUMBER_FIELD_PATTERN})"
        for field in LABELLED_LINE
    )
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read undecoded lines from the files at ``path`` into ``raw_line``. Large files are read in parallel."""
    line = col("value").cast("binary")
    line_without_cr = when(
        endswith(line, lit(b"\r")), substr(line, lit(1), length(line) - 1)
    )
    return spark.read.text(path, lineSep="\n").select(
        line_without_cr.otherwise(line).alias("raw_line")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the six typed columns and ``problem``, which is null for a valid line.

    Invalid lines are marked ``blank``, ``malformed`` (not six well-formed fields with the first two being
    integers or empty) or ``out_of_range``. Empty fields become null, and text is not trimmed.
    """
    line = decode("raw_line", ENCODING)
    record = from_csv(
        replace(line, lit(_NUL), lit(_NUL_STAND_IN)),
        _SCHEMA_WITH_CORRUPT_RECORD.toDDL(),
        _CSV_OPTIONS,
    )
    problem = (
        when(length("raw_line") == 0, "blank")
        .when(col("record").isNull(), "malformed")
        .when(col("record.unconverted").isNotNull(), "out_of_range")
    )
    parsed = lines.withColumn(
        "record", pushdown_barrier(when(line.rlike(_VALID_LINE_PATTERN), record))
    )
    return parsed.select(
        *lines.columns, *map(_field_value, LABELLED_LINE), problem.alias("problem")
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid, typed rows from :func:`parse_lines`, including duplicates."""
    return parsed.filter(col("problem").isNull()).drop("raw_line", "problem")


def filter_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return rejected lines with their original bytes and ``problem``, excluding blank lines."""
    return parsed.filter(col("problem") != "blank").drop(*LABELLED_LINE.names)


def _field_value(field: StructField) -> Column:
    value = col("record")[field.name]
    if field.dataType == TEXT:
        value = replace(value, lit(_NUL_STAND_IN), lit(_NUL))
    return value.alias(field.name)

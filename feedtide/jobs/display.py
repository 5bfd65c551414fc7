"""Helpers for printing job results."""

from contextlib import redirect_stdout
from typing import TextIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit

PREVIEW_ROWS = 10

_ESCAPES = {code: repr(chr(code))[1:-1] for code in (*range(32), *range(127, 160))}


def show(title: str, df: DataFrame, out: TextIO, limit: int = PREVIEW_ROWS) -> None:
    """Print a title and the first ``limit`` rows, without truncating values."""
    with redirect_stdout(out):
        print(title)
        df.show(limit, truncate=False)


def show_all(title: str, df: DataFrame, out: TextIO) -> None:
    """Print a title and every row, one per line, escaping control characters. Collects one partition at a time."""
    string_cols = (
        coalesce(df[name].cast("string"), lit("NULL")) for name in df.columns
    )
    print(title, f"|{'|'.join(df.columns)}|", sep="\n", file=out)
    for (line,) in df.select(concat_ws("|", *string_cols)).toLocalIterator():
        print(f"|{line.translate(_ESCAPES)}|", file=out)
    out.flush()

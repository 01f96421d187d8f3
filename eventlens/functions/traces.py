"""Stack traces in log lines, read by a table function for SQL."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

#: One line of a trace: ``at method(file:line)``, after any blanks and before at most one carriage return.
FRAME = re.compile(r"[ \t]*at ([^ \t\r():]+)\(([^ \t\r():]+):([0-9]{1,9})\)\r?")
SQL_FUNCTION = "stack_frames"


class StackFrames:
    """Every frame in a text, one row each; a text without frames gives no row."""

    def eval(self, text: str | None) -> Iterator[tuple[str, str, int]]:
        for line in (text or "").split("\n"):
            frame = FRAME.fullmatch(line)
            if frame:
                yield frame[1], frame[2], int(frame[3])


def register_stack_frames(spark: SparkSession, name: str = SQL_FUNCTION) -> str:
    """Register ``name(text STRING)``, a table of ``method, file, line``, for use after LATERAL in SQL."""
    spark.udtf.register(name, udtf(StackFrames, returnType="method string, file string, line int"))
    return name

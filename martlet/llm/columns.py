"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.session import stored

#: Words are runs of anything but blanks and line breaks.
WORD = r"[^\x20\x09-\x0D]+"
#: What stands between two words.
BLANKS = r"[\x20\x09-\x0D]+"
#: What stands between lower-case words of digits, letters a to z and non-ASCII characters.
BETWEEN_PLAIN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    An optimiser may copy a projected column into a lambda that reads it, and
    so evaluate it again for each array element; a lambda's own argument is
    never copied.
    """
    return F.transform(F.array(value), body)[0]


def once(value: Column) -> Column:
    """``value`` as a generated column, which filters above it can't copy and evaluate again."""
    return F.explode(F.array(value))


def document_key(doc_id: Column, text: Column) -> Column:
    """A key of a row's id and text, also for rows whose id is null or repeated."""
    return F.xxhash64(doc_id, text)


def whole_row(rows: DataFrame) -> Column:
    """All columns packed as ``row``, so that no name clashes with those of later steps."""
    return F.struct(*(F.col(f"`{name}`") for name in rows.columns)).alias("row")


def id_fold(doc_id: Column, folds: int) -> Column:
    """Stable fold 0..folds-1 of an id: CRC-32 of the id's text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def stored_alone(frame: DataFrame) -> DataFrame:
    """``stored``, without the shuffle files it came from, which may be as large as the texts."""
    conf, cleanup = frame.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(cleanup, "false")
    conf.set(cleanup, "true")
    try:
        return stored(frame)
    finally:
        conf.set(cleanup, before)

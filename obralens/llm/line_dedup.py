"""Removing runs of lines that the corpus has had before, with built-in functions alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from obralens.llm.corpus import DOCUMENT_KEY_COLUMNS, with_document_keys
from obralens.operators.joins import shuffle_join

LINE_TRIM_CHARS = " \t\v\f\r"


def remove_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Take from `text` every line that a later occurrence of a window of lines covers.

    A window is `window_lines` consecutive lines, not counting blank ones, compared by a 96-bit hash
    and without the white space around each line. Windows overlap. The occurrence that stays is the
    first by `doc_id`, null last, and then by position, so a text can also repeat itself. Blank
    lines inside a removed window go with it; all else stays as it was.

    Every row stays, with `n_lines` and `n_removed_lines` added in place of any such columns. A null
    text stays null and has no lines. Rows equal in id and text are one document and get the same
    result; different texts of one id are ordered by their hash.

    Each window is reduced to its first occurrence before and after the shuffle, and a document
    learns only which of its windows are firsts. No join meets a window, however common, and
    adaptive execution shares out the rows of a document that is repeated under one id.
    """
    keyed = with_document_keys(documents)
    firsts = (
        _split_lines(keyed, window_lines)
        .select(*DOCUMENT_KEY_COLUMNS, inline(_windows(window_lines)))
        .groupBy("hash", "check")
        .agg(F.min(struct(*DOCUMENT_KEY_COLUMNS, "start")).alias("first"))
        .select("first.*")
        # Grouped by a struct, these get a shuffle of their own, without which no join is split.
        .groupBy(struct(*DOCUMENT_KEY_COLUMNS).alias("document"))
        .agg(collect_list("start").alias("firsts"))
        .select("document.*", "firsts")
    )

    filled, lines = col("filled"), col("lines")
    later = array_except("starts", coalesce("firsts", array()))
    covered = transform(
        later, lambda at: sequence(filled[at], filled[at + window_lines - 1])
    )
    kept = array_except(_index_range(size(lines)), flatten(covered))
    return (
        _split_lines(
            shuffle_join(keyed, firsts, DOCUMENT_KEY_COLUMNS), window_lines
        ).select("row", "lines", kept.alias("kept"))
        # A later filter stops at this generator. Pushed further down, it would paste the splitting
        # of the text into the loops over its lines.
        .select(inline(array(_rebuild_document(col("row"), lines, col("kept")))))
    )


def _split_lines(keyed: DataFrame, window_lines: int) -> DataFrame:
    """Add `lines`, the positions of those not blank in `filled`, and its windows' `starts`."""
    lines = col("lines")
    filled = F.filter(_index_range(size(lines)), lambda at: _trim_line(lines[at]) != "")
    return (
        keyed.withColumn("lines", coalesce(split("row.text", "\n"), array()))
        .withColumn("filled", filled)
        .withColumn("starts", _index_range(size("filled") - window_lines + 1))
    )


def _windows(window_lines: int) -> Column:
    def window(start: Column) -> Column:
        lines = [
            _trim_line(col("lines")[col("filled")[start + k]])
            for k in range(window_lines)
        ]
        return struct(
            start.alias("start"),
            xxhash64(*lines).alias("hash"),
            F.hash(*lines).alias("check"),
        )

    return transform("starts", window)


def _rebuild_document(row: Column, lines: Column, kept: Column) -> Column:
    text = array_join(transform(kept, lambda at: lines[at]), "\n")
    n_removed = size(lines) - size(kept)
    return (
        row.withField("text", when(n_removed > 0, text).otherwise(row["text"]))
        .withField("n_lines", size(lines).cast("bigint"))
        .withField("n_removed_lines", n_removed.cast("bigint"))
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(LINE_TRIM_CHARS))


def _index_range(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())

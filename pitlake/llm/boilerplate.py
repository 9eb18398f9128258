"""Line deduplication by site-relative frequency: a line on too many pages of one host is boilerplate there.

The same line stays on hosts where it is rare. Only hashes of lines are shuffled, counted in the map tasks first, so
neither a huge host nor a line on every page burdens a single task. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.llm.frames import DOC_KEY_COLUMNS, join_on_doc_key, text_or_empty
from pitlake.operators.joins import lookup
from pitlake.scratch import materialize

DEFAULT_MAX_PAGE_RATIO = 0.02
DEFAULT_MIN_PAGES = 5


def strip_boilerplate(
    docs: DataFrame,
    host: Column,
    max_ratio: float = DEFAULT_MAX_PAGE_RATIO,
    min_pages: int = DEFAULT_MIN_PAGES,
) -> DataFrame:
    """Each ``doc_id`` and ``host`` with its cleaned ``text``, its ``n_lines`` and how many were removed, ``n_removed``.

    A line goes if it is on more than ``max_ratio`` of its host's pages, and on at least ``min_pages``, which protects
    small hosts. Lines end at LF and are compared without surrounding spaces, tabs and CRs. Blank lines always stay and
    are not counted. Every row is a page, repeated or not; a line counts once per page; rows with a null host form one
    host; and a null text stays null.
    """
    return _remove_boilerplate_lines(docs, host, max_ratio, min_pages).select(
        "doc_id",
        "host",
        "text",
        F.size(F.array_compact("hashes")).alias("n_lines"),
        "n_removed",
    )


def drop_boilerplate(
    docs: DataFrame,
    host: Column,
    max_ratio: float = DEFAULT_MAX_PAGE_RATIO,
    min_pages: int = DEFAULT_MIN_PAGES,
) -> DataFrame:
    """``docs`` with the texts of ``strip_boilerplate``, less the rows that held boilerplate and nothing else."""
    left = _remove_boilerplate_lines(docs, host, max_ratio, min_pages).filter(
        "emptied IS NOT TRUE"
    )
    return left.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _remove_boilerplate_lines(
    docs: DataFrame, host: Column, max_ratio: float, min_pages: int
) -> DataFrame:
    def line_hash(line: Column) -> Column:
        content = F.btrim(line, F.lit(" \t\r"))
        return F.when(content != "", F.xxhash64(content))

    pages = docs.select(
        F.struct("*").alias("row"),
        host.alias("host"),
        "doc_id",
        F.xxhash64("text", host).alias("text_hash"),
    )
    lines = F.split(text_or_empty("row.text"), "\n")
    hashed = pages.select(
        *DOC_KEY_COLUMNS,
        F.xxhash64("host").alias("site"),
        F.transform(lines, line_hash).alias("hashes"),
    )
    marked = join_on_doc_key(
        pages, _find_boilerplate_positions(materialize(hashed), max_ratio, min_pages)
    )
    kept = "transform(array_except(sequence(0, size(lines) - 1), positions), position -> lines[position])"
    return marked.withColumn("lines", lines).withColumns(
        {
            "text": F.expr(
                f"if(positions IS NULL, row.text, array_join({kept}, '\\n'))"
            ),
            "hashes": F.transform("lines", line_hash),
            "n_removed": F.zeroifnull(F.array_size("positions")),
        }
    )


def _find_boilerplate_positions(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    totals = pages.groupBy("site").agg(F.count("*").alias("total"))
    counts = (
        pages.select("site", F.explode(F.array_distinct("hashes")).alias("line"))
        .groupBy("site", "line")
        .count()
    )
    repeated = lookup(counts.filter(F.col("count") >= min_pages), totals, ["site"])
    boilerplate = materialize(
        repeated.filter(F.col("count") / F.col("total") > max_ratio).select(
            "site", "line"
        )
    )
    counted = pages.withColumn("n_lines", F.size(F.array_compact("hashes")))
    lines = counted.select(
        *DOC_KEY_COLUMNS,
        "site",
        "n_lines",
        F.posexplode("hashes").alias("position", "line"),
    )
    positions = F.collect_set("position")
    return (
        lookup(lines, boilerplate, ["site", "line"], "left_semi")
        .groupBy(DOC_KEY_COLUMNS)
        .agg(
            positions.alias("positions"),
            (F.size(positions) == F.max("n_lines")).alias("emptied"),
        )
    )

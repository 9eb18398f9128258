"""Finding benchmark passages in training text by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Both sides keep the least hash of the word k-grams in each sliding window. Texts that share ``window`` words share a
whole sliding window and so its minimum: joining the fingerprints misses nothing. Each hit is extended to the windows
around it, which are compared word for word and united into spans. Only built-in functions are used.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.llm.frames import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    doc_key_exprs,
    prepare_join_side,
    lower_ascii,
    filter_by_doc_key,
    collect_spans_by_document,
    text_or_empty,
)
from pitlake.operators.joins import lookup, union_all
from pitlake.scratch import materialize

# All of ASCII but letters and digits, listed one by one, which Java matches three times as fast as ranges.
_SEPARATOR_PATTERN = (
    "["
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Where each document repeats ``window`` consecutive words of a benchmark item, or all words of a shorter one.

    ``benchmark`` has ``item_id`` and ``text``. ASCII punctuation and the case of A-Z are ignored. Returns ``doc_id``,
    ``n_words``, the half-open word ``spans`` that are hit, their total length ``n_hit`` and the sorted, distinct
    ``item_ids`` as text. A null text has no words. An item without an id marks words but is not listed.
    """
    hits, item_windows = _find_hits(docs, benchmark, window, gram)
    sources = lookup(
        hits.select(*DOC_KEY_COLUMNS, "passage").distinct(), item_windows, ["passage"]
    )
    items = sources.groupBy(DOC_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    counted = docs.select(
        *doc_key_exprs(), F.size(_words()).cast("bigint").alias("n_words")
    )
    return join_on_doc_key(
        join_on_doc_key(counted, collect_spans_by_document(hits)), items
    ).select(
        "doc_id",
        "n_words",
        F.zeroifnull("covered").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """The rows of ``docs`` in which ``find_contamination`` finds nothing, those without text included."""
    hits, _ = _find_hits(docs, benchmark, window, gram)
    return filter_by_doc_key(docs, hits.select(DOC_KEY_COLUMNS).distinct(), "left_anti")


def winnow(texts: DataFrame, gram: int, width: int) -> DataFrame:
    """Add a row for each ``fingerprint`` of the array ``words``, with the ``position`` of its ``gram`` words.

    A fingerprint is the least, and among equals the last, of ``width`` consecutive hashes. It ignores case.
    """
    hashed = texts.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(F.lower(word)))
    )
    # Windows become rows, because generated code reads the array in place several times faster than a lambda does.
    last_window = F.size("hashes") - (gram + width - 1)
    windows = hashed.withColumn(
        "first", F.explode(F.when(last_window >= 0, F.sequence(F.lit(0), last_window)))
    )

    def gram_hash(offset: int) -> Column:
        return F.expr(
            " ^ ".join(
                f"shiftleft(hashes[first + {offset + word}], {word})"
                for word in range(gram)
            )
        )

    first = F.col("first")
    inside = {f"gram_{offset}": gram_hash(offset) for offset in range(width)}
    least = F.least(*inside) if width > 1 else F.col("gram_0")
    is_new = (
        (first == 0)
        | (F.col(f"gram_{width - 1}") == least)
        | (F.when(first > 0, gram_hash(-1)) < least)
    )
    chosen = windows.withColumns(inside).withColumn(
        "fingerprint", F.explode(F.when(is_new, F.array(least)))
    )
    places = [
        F.when(F.col(name) == F.col("fingerprint"), first + offset)
        for offset, name in enumerate(inside)
    ]
    return chosen.withColumn("position", F.coalesce(*reversed(places))).drop(
        "hashes", "first", *inside
    )


def _words() -> Column:
    return F.array_remove(F.split(text_or_empty(), _SEPARATOR_PATTERN), "").alias(
        "words"
    )


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Every occurrence of an item's window in a document, and the windows of each item."""
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    items = benchmark.select(F.col("item_id").cast("string"), _words())
    items = materialize(
        items.withColumn("length", F.least(F.size("words"), F.lit(window)))
    ).filter("length > 0")
    passages = "transform(sequence(1, size(words) - length + 1), i -> array_join(slice(words, i, length), ' '))"
    folded = {"passage": lower_ascii(F.col("passage"))}
    item_windows = items.selectExpr(
        "item_id", f"explode({passages}) AS passage"
    ).withColumns(folded)
    item_windows = prepare_join_side(item_windows.distinct())

    # At most ``window`` numbers. Only items shorter than a k-gram need a pass of their own.
    lengths = sorted(items.agg(F.collect_set("length")).first()[0]) or [window]
    texts = docs.select(*doc_key_exprs(), _words())
    candidates = union_all(
        _extract_candidate_windows(texts, items, list(group), size)
        for size, group in groupby(lengths, lambda length: min(length, gram))
    )
    return (
        materialize(
            candidates.withColumns(folded).join(item_windows, "passage", "left_semi")
        ),
        item_windows,
    )


def _extract_candidate_windows(
    texts: DataFrame, items: DataFrame, lengths: Sequence[int], gram: int
) -> DataFrame:
    """The windows of the given lengths that contain a fingerprint of an item with windows of such a length."""
    width = min(lengths) - gram + 1
    reach = max(lengths) - gram
    known = (
        winnow(items.filter(F.col("length").isin(lengths)), gram, width)
        .select("fingerprint")
        .distinct()
    )
    offset = F.greatest(F.col("position") - reach, F.lit(0))
    context = F.slice("words", offset + 1, F.col("position") - offset + gram + reach)
    seeds = winnow(texts, gram, width).select(
        *DOC_KEY_COLUMNS, "fingerprint", offset.alias("offset"), context.alias("near")
    )
    return (
        seeds.join(prepare_join_side(known), "fingerprint", "left_semi")
        .withColumn("length", F.explode(F.lit(lengths)))
        .filter("size(near) >= length")
        .withColumn("shift", F.expr("explode(sequence(0, size(near) - length))"))
        .selectExpr(
            *DOC_KEY_COLUMNS,
            "offset + shift AS start",
            "offset + shift + length AS end",
            "array_join(slice(near, shift + 1, length), ' ') AS passage",
        )
    )

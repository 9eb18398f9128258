"""Document fingerprints that are independent of paragraph order and can be updated incrementally.

Each paragraph is hashed to a vector of ``NUM_LANES`` signed 16-bit integers, and a fingerprint is the lane-wise sum of
those vectors modulo 2^32 (a multiset hash based on Bellare and Micciancio, 1997). Adding two fingerprints gives the
fingerprint of the combined texts, and subtracting one removes its paragraphs. Because lanes are wider than their terms,
the sum is also a random projection of the paragraph counts, which ``estimate_similarity`` uses to estimate overlap.

The hash resists accidental collisions, but not adversarial ones. Only built-in column expressions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.llm.frames import text_or_empty

NUM_LANES = 64
_MODULUS = 1 << 32


def compute_fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text, treating each non-empty line as a paragraph.

    Repeated paragraphs count once per occurrence. Null or empty text gives an all-zero fingerprint.
    """
    paragraphs = F.array_remove(F.split(text_or_empty(text), r"\r?\n"), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add_paragraph(totals: Column, digest: Column) -> Column:
        return F.transform(
            totals,
            lambda total, lane: total + F.shiftright(F.xxhash64(lane, digest), 48),
        )

    zeros = F.array_repeat(F.lit(0).cast("bigint"), NUM_LANES)
    return F.aggregate(
        digests, zeros, add_paragraph, lambda totals: F.transform(totals, _signed_mod)
    )


def add_fingerprints(base: Column | str, delta: Column | str) -> Column:
    """Return fingerprint ``base`` after adding, at any position, the paragraphs with fingerprint ``delta``."""
    return F.zip_with(base, delta, lambda total, term: _signed_mod(total + term))


def delete(base: Column | str, delta: Column | str) -> Column:
    """Return fingerprint ``base`` after removing the paragraphs with fingerprint ``delta``."""
    return F.zip_with(base, delta, lambda total, term: _signed_mod(total - term))


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of shared paragraphs to within about 1/8. Equal fingerprints give exactly 1."""

    def array_sum(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

    squared_distance = array_sum(F.zip_with(left, right, lambda a, b: F.pow(a - b, 2)))
    squared_norms = array_sum(
        F.zip_with(left, right, lambda a, b: F.pow(a, 2) + F.pow(b, 2))
    )
    return F.greatest(
        1 - squared_distance / F.greatest(squared_norms, F.lit(1.0)), F.lit(0.0)
    )


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string with eight digits per lane."""
    return F.lower(
        F.array_join(
            F.transform(
                fingerprint, lambda lane: F.lpad(F.hex(F.pmod(lane, _MODULUS)), 8, "0")
            ),
            "",
        )
    )


def compare_texts(df: DataFrame, **other_columns: str) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and compare it with the fingerprints of other text columns.

    For example, ``draft="draft_text"`` adds ``draft_fingerprint`` and the similarity score ``near_draft``. Existing
    columns with those names are overwritten. Rows are processed independently, so no shuffle is needed.
    """
    fingerprints_df = df.select(
        F.struct("*").alias("row"),
        compute_fingerprint("text").alias("own"),
        *(
            compute_fingerprint(column).alias(f"of_{name}")
            for name, column in other_columns.items()
        ),
    )
    row = F.col("row").withField("fingerprint", to_hex("own"))
    for name in other_columns:
        row = row.withField(f"{name}_fingerprint", to_hex(f"of_{name}"))
        row = row.withField(f"near_{name}", estimate_similarity("own", f"of_{name}"))
    return fingerprints_df.select(row.alias("row")).select("row.*")


def _signed_mod(total: Column) -> Column:
    """Return the signed remainder modulo ``_MODULUS`` that is closest to zero."""
    return F.pmod(total + _MODULUS // 2, _MODULUS) - _MODULUS // 2

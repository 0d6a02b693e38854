"""Bitmap offsets for visitor counting, and deterministic salt buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The single polynomial hash of the visitor bitmap: multiplier and bitmap size.
OFFSET_MULTIPLIER = 61
BITMAP_BITS = 1 << 18


def bitmap_offset(user_id, bits: int = BITMAP_BITS, multiplier: int = OFFSET_MULTIPLIER) -> Column:
    """Fold ``h = h * multiplier + code`` over the id's decimal text, modulo ``bits``.

    The fold is reduced at every step, so it never overflows and equals the
    unreduced fold taken modulo ``bits``. A negative id keeps its leading '-'.
    """
    c = F.col(user_id) if isinstance(user_id, str) else user_id
    chars = F.split(c.cast("string"), "")
    folded = F.aggregate(
        chars,
        F.lit(0).cast("long"),
        lambda h, ch: F.pmod(h * F.lit(multiplier) + F.ascii(ch), F.lit(bits)),
    )
    return folded.cast("int")


def salt_bucket(seq, buckets: int) -> Column:
    """A bucket 0..buckets-1 that depends on ``seq`` only, so retries agree."""
    c = F.col(seq) if isinstance(seq, str) else seq
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")

"""Fill-in-the-middle training texts: a text's middle lines are moved to its end.

Each text is cut after two lines drawn from a hash of its key. The lines between the
cuts become the middle, which a model learns to fill in from what stands around it. The
text comes out as prefix, suffix and middle (``psm``) or suffix, prefix and middle
(``spm``), each behind its mark. A text that is empty, holds a mark itself or is not drawn
stays as it is (``plain``).

A batch of texts goes through one chain of columnar steps: all lines of the batch lie in
one array beside the number of their text and their place in it, and are filtered by part
and joined again. There is no loop over texts.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
RESULT = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend only on the key and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("bigint") for at in (1, 9, 17, 25)]


def remainder(number: pa.Array, divisor) -> pa.Array:
    return pc.subtract(number, pc.multiply(pc.divide(number, divisor), divisor))


def rearrange(texts: pa.Array, cut_a: pa.Array, cut_b: pa.Array, chance: pa.Array, order: pa.Array,
              percent: int, suffix_first_percent: int, marks: tuple[str, str, str]) -> pa.Array:
    """The texts of one batch with their middles moved to the end, as ``RESULT``."""
    lines = pc.split_pattern(texts, "\n")
    pieces, owner = pc.list_flatten(lines), pc.list_parent_indices(lines)
    sizes = pc.cast(pc.list_value_length(lines), pa.int64())
    starts = pc.subtract(pc.cumulative_sum(sizes), sizes)
    ordinal = pc.subtract(pa.array(range(len(pieces)), pa.int64()), pc.take(starts, owner))

    # Every piece but a text's last one ends in a line break; an empty last one is no line.
    last = pc.equal(ordinal, pc.subtract(pc.take(sizes, owner), 1))
    units = pc.if_else(last, pieces, pc.binary_join_element_wise(pieces, "\n", ""))
    n = pc.subtract(sizes, pc.cast(pc.or_(pc.ends_with(texts, "\n"), pc.equal(texts, "")), pa.int64()))
    cuts = [remainder(c, pc.add(n, 1)) for c in (cut_a, cut_b)]
    low, high = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)

    def part(begin: pa.Array, end: pa.Array) -> pa.Array:
        inside = pc.and_(pc.greater_equal(ordinal, pc.take(begin, owner)),
                         pc.less(ordinal, pc.take(end, owner)))
        counts = pc.cumulative_sum(pc.cast(pc.subtract(end, begin), pa.int32()))
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), counts])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(units, inside)), "")

    prefix, middle, suffix = part(pc.multiply(n, 0), low), part(low, high), part(high, n)
    before, after, hole = marks
    psm = pc.binary_join_element_wise(before, prefix, after, suffix, hole, middle, "")
    spm = pc.binary_join_element_wise(after, suffix, before, prefix, hole, middle, "")

    plain = pc.or_(pc.equal(texts, ""), pc.greater_equal(remainder(chance, 100), percent))
    for mark in marks:
        plain = pc.or_(plain, pc.match_substring(texts, mark))
    turned = pc.less(remainder(order, 100), suffix_first_percent)
    none = pa.scalar(None, pa.int64())
    return pa.StructArray.from_arrays([
        n, pc.if_else(plain, "plain", pc.if_else(turned, "spm", "psm")),
        *[pc.if_else(plain, none, pc.cast(pc.utf8_length(p), pa.int64())) for p in (prefix, middle)],
        pc.if_else(plain, texts, pc.if_else(turned, spm, psm)),
    ], ["n", "form", "prefix_chars", "middle_chars", "output"])


def fill_middle(text: Column, key: Column, seed: int = 7, percent: int = 100,
                suffix_first_percent: int = 50, marks: tuple[str, str, str] = MARKS) -> Column:
    """A struct with the number of lines, the form, the lengths of prefix and middle, and the output.

    ``percent`` of the texts are rearranged, and of these ``suffix_first_percent`` begin with
    the suffix. Null texts count as empty. Rows with equal keys are cut by equal draws; a
    null key is a key like any other.
    """
    def moved(*columns: pa.Array) -> pa.Array:
        return rearrange(*columns, percent, suffix_first_percent, marks)

    return F.arrow_udf(moved, RESULT)(F.coalesce(text, F.lit("")), *draws(key, seed))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_middle`` rearranged, exactly as it was."""
    parts = F.split(output, "|".join(map(re.escape, marks)))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))

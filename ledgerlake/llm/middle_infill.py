"""Fill-in-the-middle training texts: a text cut in three, with its middle moved to the end.

Every byte of a text gets a character class, and a wavelet matrix over the classes
answers how many bytes of a class lie before a position. Units (characters, or words
and single signs) begin at some of the classes, so their number before a position is
a sum of such ranks, and the place of a cut is found by bisection on it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.wavelet import WaveletMatrix
from ledgerlake.llm.words import text_slices

# Classes of bytes: inside a character, a letter after a letter, a letter that opens a word, others.
INSIDE, LETTER, WORD, OTHER = range(4)
CLASS_BITS = 2
# The classes at which a unit of each kind does not begin.
UNITS = {"token": (INSIDE, LETTER), "character": (INSIDE,)}

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RESULTS = ("n_units", "form", "prefix_chars", "middle_chars", "output")
_CUTS = "n long, first long, second long, prefix_chars long, middle_chars long"
_CUTS_ARROW = ["n", "first", "second", "prefix_chars", "middle_chars"]


def byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of every byte of the texts in ``data``; a word never crosses texts."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    after_letter = np.append(False, letter[:-1])[:len(data)]
    after_letter[offsets[:-1][offsets[:-1] < len(data)]] = False
    classes = np.full(len(data), OTHER, np.uint8)
    classes[(data & 0xC0) == 0x80] = INSIDE
    classes[letter] = WORD
    classes[letter & after_letter] = LETTER
    return classes


def _begun(matrix: WaveletMatrix, at: np.ndarray, unit: str) -> np.ndarray:
    """Units that begin before each position."""
    return at - sum(matrix.rank(code, at) for code in UNITS[unit])


def _find_cuts(text: pa.Array, one: pa.Array, two: pa.Array, unit: str) -> pa.Array:
    """Units, both cuts in bytes, and characters before and between them, for each text."""
    draws = np.stack([one.to_numpy(zero_copy_only=False), two.to_numpy(zero_copy_only=False)])
    found = [np.empty((5, 0), np.int64)]
    for row, data, offsets in text_slices(text):
        matrix = WaveletMatrix(byte_classes(data, offsets), CLASS_BITS)
        start, end = offsets[:-1], offsets[1:]
        base = _begun(matrix, start, unit)
        n = _begun(matrix, end, unit) - base
        wanted = np.sort(draws[:, row:row + len(n)] % (n + 1), axis=0)
        low, high = np.stack([start, start]), np.stack([end, end])
        while (low < high).any():
            middle = (low + high + 1) >> 1
            fits = _begun(matrix, middle, unit) - base <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        chars = np.diff(_begun(matrix, np.stack([start, *low]), "character"), axis=0)
        found.append(np.stack([n, *(low - start), *chars]))
    return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)],
                                      _CUTS_ARROW)


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers from 0 to 2^32 - 1, drawn by seed and document id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def move_middles(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1,
                 percent_moved: int = 90, percent_suffix_first: int = 20,
                 unit: str = "token") -> DataFrame:
    """``docs`` with each text rewritten for fill-in-the-middle training as ``output``.

    A text of ``n_units`` units is cut at two places drawn by ``seed`` and id, each
    equally likely before, between or after any units. With ``unit`` "token" a word
    (a run of ASCII letters) or any other single character is a unit, so words stay
    whole. ``form`` is one of

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle,
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for about
      ``percent_suffix_first`` of a hundred of those moved,
    * ``plain``: the text as it is. So are texts not drawn for moving, empty texts and
      texts that hold one of the marks, as these could not be told from the marks.

    ``prefix_chars`` and ``middle_chars`` count characters and are NULL in plain texts.
    A NULL text counts as empty, and rows with a NULL id draw alike. Repeated rows
    stay and come out equal. Input columns named like a result are replaced.
    """
    source = docs.select(
        *[F.col(c).alias(f"_in_{i}") for i, c in enumerate(docs.columns) if c not in RESULTS],
        F.coalesce(F.col(text), F.lit("")).alias("_text"),
        F.array(*draws(F.col(doc_id), seed)).alias("_draw"))

    @F.arrow_udf(_CUTS)
    def find(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        return _find_cuts(texts, one, two, unit)

    cut = source.withColumn("_cut", find("_text", F.col("_draw")[0], F.col("_draw")[1]))

    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("_text", F.lit(mark))
    plain = (F.col("_text") == "") | marked | (F.col("_draw")[2] % 100 >= percent_moved)
    formed = cut.withColumn("_form", F.when(plain, "plain").when(
        F.col("_draw")[3] % 100 < percent_suffix_first, "spm").otherwise("psm"))

    data, first, second = F.col("_text").cast("binary"), F.col("_cut.first"), F.col("_cut.second")
    prefix = F.substr(data, F.lit(1), first.cast("int")).cast("string")
    middle = F.substr(data, (first + 1).cast("int"), (second - first).cast("int")).cast("string")
    suffix = F.substr(data, (second + 1).cast("int")).cast("string")
    output = F.when(F.col("_form") == "plain", F.col("_text")).when(
        F.col("_form") == "psm",
        F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)).otherwise(
        F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    moved = F.col("_form") != "plain"
    return formed.select(
        *[F.col(f"_in_{i}").alias(c) for i, c in enumerate(docs.columns) if c not in RESULTS],
        F.col("_cut.n").alias("n_units"), F.col("_form").alias("form"),
        F.when(moved, F.col("_cut.prefix_chars")).alias("prefix_chars"),
        F.when(moved, F.col("_cut.middle_chars")).alias("middle_chars"), output.alias("output"))


def restore_text(output: Column, form: Column) -> Column:
    """The text that ``move_middles`` was given, from its output and form alone."""
    def part(mark: str, following: str | None) -> Column:
        rest = F.split_part(output, F.lit(mark), F.lit(2))
        return F.split_part(rest, F.lit(following), F.lit(1)) if following else rest

    return F.when(form == "plain", output).when(
        form == "psm", F.concat(part(PREFIX, SUFFIX), part(MIDDLE, None), part(SUFFIX, MIDDLE))
    ).otherwise(F.concat(part(PREFIX, MIDDLE), part(MIDDLE, None), part(SUFFIX, PREFIX)))

"""Removal of lines that repeat an earlier line of the corpus up to a few edited words.

One edit is allowed from five words on, and one for every ten words in longer lines.
An edit replaces, adds or leaves out a word. Every line gives a set of hashed keys, of
which lines within their edits of each other always share one:

* With one edit, the keys are the line's deletion neighbourhood: the line itself and
  the line without each of its words.
* A neighbourhood of ``k`` deletions would hold ``n`` over ``k`` variants, so longer
  lines are cut into parts of about three words, behind words with certain last letters.
  An edit changes at most two parts, also where it adds or removes a cut. So of all parts
  in one fixed order, the first that two lines share is among the first ``2 k + 1`` of each.
* A line with fewer parts than that also has keys of its pairs of neighbouring words, of
  which an edit changes at most two as well, and of which there are always enough.

An equality join on the keys finds the pairs. Each line also has a signature in which
an edit changes at most two bits; pairs that pass it are decided by the edit distance of
the whole lines. Keys are spread once, and only those that two lines share are kept.
All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.groups import BROADCAST_KEYS, stored, with_keys

# One edit in five words leaves four fifths equal; shorter lines only match exactly.
MIN_WORDS = 5
WORDS_PER_EDIT = 10
# A part ends behind a word with one of these last characters, in most languages one word
# in three. Others only need more keys.
PART_END = " (?<=[cdfilorstux0-4*%\u00e0-\u00ef\u03b1-\u03b8\u0430-\u0438] )"
# Keys begin with the length of their text, up to so many bytes, so that long ones come
# first in their order: they are rarer.
LONGEST, LENGTH_UNIT = 63, 2**57
# So many of the earliest lines of a key are compared before all others.
EARLY_LINES = 16
# Words are compared as characters from this code point on, of which there are so many.
FIRST_CHARACTER, CHARACTERS = 0x10000, 0x100000


def _normal(line: Column) -> Column:
    return F.lower(F.trim(line))


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that is not blank: where it stands, its hash and its normal form."""
    return docs.select("doc_id", "doc_key", F.posexplode(F.split("text", "\n"))).where(
        F.trim("col") != "").select("doc_id", "doc_key", "pos", _normal(F.col("col")).alias(
            "line")).withColumn("line_key", F.xxhash64("line"))


def _n_words(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _edits(n_words: Column) -> Column:
    """Edits within which a line of ``n_words``, at least MIN_WORDS, repeats another."""
    return F.greatest(F.floor(n_words / WORDS_PER_EDIT).cast("int"), F.lit(1))


def _deletions(hashes: Column, whole: Column) -> Column:
    """Hashes of the line and of the line without each of its words.

    ``whole`` combines the ``hashes`` of all words with XOR, so one more XOR takes a word out.
    Lines with the same words in another order share keys too; their distance tells them apart.
    """
    return F.array_append(F.transform(hashes, lambda h: whole.bitwiseXOR(h)), whole)


def _ordered_key(text: Column) -> Column:
    """A hash of ``text`` that is smaller than those of shorter texts."""
    return F.xxhash64(text).bitwiseAND(F.lit(LENGTH_UNIT - 1)) - F.least(
        F.octet_length(text), F.lit(LONGEST)) * F.lit(LENGTH_UNIT)


def _first_keys(texts: Column, most: Column) -> Column:
    return F.slice(F.sort_array(F.transform(texts, _ordered_key)), F.lit(1), most)


def _search_keys(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """(line_key, key) for every distinct line; lines within their edits of each other share one.

    A line just long enough for two edits also has the keys of a single one, which it
    shares with shorter lines. What functions of array elements use are columns of their
    own, as an expression inside such a function is worked out again for each element.
    """
    again = firsts.where("n > 1").select("line_key", F.col("first.doc_key").alias("first_doc"),
                                         F.col("first.pos").alias("first_pos"))
    few = again.count() <= BROADCAST_KEYS // 4  # these rows are wider than keys alone

    def once(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(again) if few else again, "line_key", "left").where(
            "first_doc IS NULL OR (first_doc = doc_key AND first_pos = pos)")

    # A join that shuffles waits for the keys, which take less room than the texts of lines.
    lines = once(lines) if few else lines
    n, most = F.col("n_words"), 2 * _edits(F.col("n_words")) + 1
    none = F.array().cast("array<bigint>")
    short, long_ = n.between(MIN_WORDS, 2 * WORDS_PER_EDIT), n >= 2 * WORDS_PER_EDIT
    split = lines.withColumn("n_words", _n_words(F.col("line"))).select(
        "line_key", "doc_key", "pos", "line", "n_words",
        F.when(short, F.transform(
            F.split("line", " "), lambda w: F.xxhash64(w))).otherwise(none).alias("hashes"),
        F.when(long_, F.split("line", PART_END)).alias("parts"))
    whole = F.aggregate("hashes", F.lit(0).cast("long"), lambda all_, h: all_.bitwiseXOR(h))
    words = F.split("line", " ")
    neighbours = F.zip_with(F.slice(words, F.lit(1), n - 1), F.slice(words, F.lit(2), n - 1),
                            lambda a, b: F.concat_ws(" ", a, b))
    keyed = split.withColumn("whole", whole).select("line_key", "doc_key", "pos", F.concat(
        F.when(short, _deletions(F.col("hashes"), F.col("whole"))).otherwise(none),
        F.when(long_, _first_keys(F.col("parts"), most)).otherwise(none),
        F.when(long_ & (F.size("parts") < most), _first_keys(neighbours, most)).otherwise(none),
    ).alias("keys"))
    distinct = keyed if few else once(keyed)
    # A plain explode would first filter by the size of the arrays and work them out twice.
    return distinct.select("line_key", F.explode_outer(F.array_distinct("keys")).alias("key")).where(
        "key IS NOT NULL")


def _signature(words: Column) -> Column:
    """64 bits, each telling whether an odd number of the line's ``words`` belong to it."""
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(w))))


def _characters(words: Column) -> Column:
    """The line with each word as one character, picked from a million by its hash."""
    codes = F.transform(words, lambda w: F.lpad(F.hex(
        F.pmod(F.xxhash64(w), F.lit(CHARACTERS)) + FIRST_CHARACTER), 8, "0"))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-32")


def _edited_repeats(firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """Keys of lines for which an earlier line is within their number of edits.

    ``firsts`` tells where each distinct line first stands, its length and its signature.
    Texts of lines are read from ``docs`` again where they are needed, which takes less room
    than to store them all.

    Only lines with a partner of about their length and signature are compared word by
    word: with the earliest line of each shared key first. Those without a match are then
    compared with the other ``EARLY_LINES`` of each key, and last with all later ones. In the
    last step, a pair is decided where its two lines meet, so that only a bounded number of
    pairs is written for each key of a line.
    """
    shared = stored(_search_keys(_lines(docs), firsts).withColumn("n", F.count(F.lit(1)).over(
        Window.partitionBy("key"))).where("n > 1").drop("n"), "shared-keys")
    members = stored(shared.join(firsts.select("line_key", "n_words", "signature"), "line_key"),
                     "lines-with-shared-key")

    most = _edits(F.least("other.n_words", "own.n_words"))
    same_key = F.col("own.key") == F.col("other.key")
    alike = (F.col("other.line_key") != F.col("own.line_key")) & (
        F.abs(F.col("other.n_words") - F.col("own.n_words")) <= most) & (
        (most == 1) | (F.bit_count(F.col("other.signature").bitwiseXOR(
            F.col("own.signature"))) <= 2 * most))
    with_partner = stored(members.alias("own").join(
        members.alias("other"), same_key & alike, "left_semi"), "alike-lines")
    texts = with_keys(_lines(docs), with_partner.select("line_key").distinct(), "line_key")
    coded = stored(texts.groupBy("line_key").agg(F.min("line").alias("line")).select(
        "line_key", F.split("line", " ").alias("words")).select(
        "line_key", _characters(F.col("words")).alias("coded")), "coded-lines")
    compared = stored(with_partner.join(firsts.select("line_key", "first"), "line_key").withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy("first"))),
        "lines-to-compare")
    earlier = same_key & (F.col("other.place") < F.col("own.place")) & alike

    def near(later: DataFrame, others: DataFrame) -> DataFrame:
        pairs = later.alias("own").join(others.alias("other"), earlier).select(
            "own.line_key", F.col("other.line_key").alias("other_key"), most.alias("most")).distinct()
        other_coded = coded.select(F.col("line_key").alias("other_key"),
                                   F.col("coded").alias("other_coded"))
        close = F.call_function("levenshtein", "coded", "other_coded", F.col("most")) >= 0
        return stored(pairs.join(coded, "line_key").join(other_coded, "other_key").where(
            close).select("line_key").distinct(), "edited-repeats")

    found = near(compared, compared.where("place = 1"))
    found = found.union(near(compared.where("place > 2").join(found, "line_key", "left_anti"),
                             compared.where(F.col("place").between(2, EARLY_LINES))))
    late = compared.where(F.col("place") > EARLY_LINES)
    left = late.join(found, "line_key", "left_anti")
    left = stored(left.alias("own").join(late.alias("other"), earlier, "left_semi"), "lines-left")
    others = late.join(left.select("key").distinct(), "key", "left_semi").join(coded, "line_key")
    close = F.call_function("levenshtein", "own.coded", "other.coded", most) >= 0
    return found.union(left.join(coded, "line_key").alias("own").join(
        others.alias("other"), earlier & close, "left_semi").select("line_key"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every line removed that an earlier line repeats, plus two counts.

    Lines are compared without outer blanks and without regard to case. A line goes
    if it equals an earlier one or is a few edited words away from one: one word from
    five words on, and one for every ten words of the shorter line. Earlier means a
    smaller document id, then an earlier place. Of two documents with one id, the one
    whose hash of id and text is smaller comes first; a NULL id comes before all
    others, and rows that repeat id and text count as one document.

    Adds ``n_lines`` (lines that are not blank) and ``n_kept``. A text that loses
    nothing stays as it is; any other is put together from the lines it keeps,
    without blank ones, and is empty if none is left. A NULL text stays NULL.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("doc_key"),
                        F.col(text).alias("text"))
    # Lines with one edit that share a key are so alike that a signature tells nothing more.
    n_words = _n_words(F.col("line"))
    described = _lines(keyed).withColumns({"n_words": n_words, "signature": F.when(
        n_words >= 2 * WORDS_PER_EDIT, _signature(F.split("line", " ")))})
    firsts = stored(described.groupBy("line_key").agg(
        F.min(F.struct("doc_id", "doc_key", "pos")).alias("first"), F.count(F.lit(1)).alias("n"),
        F.min("n_words").alias("n_words"), F.min("signature").alias("signature")), "first-lines")

    repeats = stored(_edited_repeats(firsts, keyed).distinct(), "edited-repeats")
    left = with_keys(firsts.select("line_key", "first.*"), repeats, "line_key", "left_anti")
    kept = left.groupBy(F.col("doc_key").alias("_doc_key")).agg(
        F.sort_array(F.collect_list("pos")).alias("_kept"))

    joined = docs.drop("n_lines", "n_kept").withColumn("_doc_key", F.xxhash64(doc_id, text)).join(
        kept, "_doc_key", "left").withColumn("_lines", F.split(text, "\n"))
    n_lines = F.when(F.col(text).isNull(), 0).otherwise(
        F.size(F.filter("_lines", lambda line: F.trim(line) != "")))
    n_kept = F.when(F.col("_kept").isNull(), 0).otherwise(F.size("_kept"))
    left = F.array_join(F.transform(F.coalesce("_kept", F.array().cast("array<int>")),
                                    lambda at: F.get("_lines", at)), "\n")
    counted = joined.withColumns({"n_lines": n_lines, "n_kept": n_kept})
    same = (F.col("n_lines") == F.col("n_kept")) | F.col(text).isNull()
    return counted.withColumn(text, F.when(same, F.col(text)).otherwise(left)).select(
        *[c for c in docs.columns if c not in ("n_lines", "n_kept")], "n_lines", "n_kept")

"""Removing lines that repeat across a corpus, exactly or nearly.

Equal lines are grouped first, whatever their length; blank lines always stay.
Two distinct lines of ``min_chars`` characters or more are near when

* one edit of a character turns one into the other, or
* at most ``changes`` words differ (one word in short lines, the cube root of
  the number of words in longer ones), and at most a tenth of the characters.

Near lines are found by segments: of a line cut into one segment more than there
may be edits, one segment stands in the other line unchanged. Short lines index
their segments by the line's length, and probe the index with their substrings
that can equal one. In a long line there are too many such substrings, so it is
indexed by its longest pairs of neighbouring words, which few other lines hold. Each
changed word takes two pairs from a line at most. So if all pairs are put in one order,
the first pair that two near lines share is among the first few of both. Lines that
meet are verified with Spark's banded edit distance, over words and over characters.
Of many lines that meet, each is compared with a few first, and then only with those
that these links leave in another class.

Lines tied together form a class, of which the first line in the document with the
smallest id stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.components import components
from fleetlens.llm.tables import bucketed, written

MAX_EDITS = 1
# Shorter lines (headings, dates, single words) often say something else when one character differs: only equal ones repeat.
MIN_CHARS = 40
# Near copies differ in this share of their characters at most.
MAX_SHARE = 0.1
# Lines of this many words or more are long; in shorter ones a single word may differ.
LONG_WORDS = 12
# Numbers of 64 bits that mark the kinds of words in a line; a power of two.
MARKS = 4
# Pairs of words in more lines than this are too frequent to compare all lines that have them.
FREQUENT = 4_000
# Orders in which the first line of a key is compared with all others of the key.
MASKS = (0, 0x2545F4914F6CDD1D)


def _segment(length: Column, i: int, edits: int) -> tuple[Column, Column]:
    """First position (from 1) and length of segment ``i`` of a line of ``length``; later ones take the remainder."""
    parts = edits + 1
    base, longer = F.floor(length / parts), length % parts
    extra_before = F.greatest(F.lit(0), F.lit(i) - (F.lit(parts) - longer))
    size = base + (F.lit(i) >= F.lit(parts) - longer).cast("int")
    return (base * i + extra_before + 1).cast("int"), size.cast("int")


def _index_keys(kind: str, length: Column, part: Callable[[Column, Column], Column], edits: int) -> Column:
    """Hashes of a line's own segments with its length and their number; ``part`` cuts a line from a position on."""
    return F.array(*(F.xxhash64(F.lit(kind), length, F.lit(i), part(*_segment(length, i, edits))) for i in range(edits + 1)))


def _probe_keys(kind: str, length: Column, part: Callable[[Column, Column], Column], edits: int) -> Column:
    """Hashes of the substrings that can equal a segment of a line up to ``edits`` shorter."""
    keys = []
    for shorter in range(edits + 1):
        for i in range(edits + 1):
            start, size = _segment(length - shorter, i, edits)
            # Edits before the segment shift it by at most i, edits after it leave at most edits - i.
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                keys.append(F.xxhash64(F.lit(kind), length - shorter, F.lit(i), part(start + shift, size)))
    return F.array_distinct(F.array(*keys))


def _segment_keys(words: Column, edits: int, by_words: bool) -> Column:
    """Keys (see ``_keys``) of segments of characters and, with ``by_words``, of words for a single edit."""
    kinds = [("characters", F.char_length("line"), F.col("line").substr, edits)]
    if by_words:
        kinds.append(("words", F.size(words), lambda start, size: F.slice(words, start, size), 1))
    return F.concat(*(of(*kind) for kind in kinds for of in (_index_keys, _probe_keys)))


def changes(words: Column) -> Column:
    """How many words may differ between a line of so many ``words`` and one that is no shorter."""
    return F.when(words < LONG_WORDS, 1).otherwise(F.floor(F.cbrt(words) + 1e-9)).cast("int")


def _pair_keys(words: Column, common: int = 1) -> Column:
    """Keys (see ``_keys``) of long lines: their first pairs of neighbouring words, the longest before others.

    A change of one word takes two pairs from a line at most. So of one pair more
    than all changes can take, near lines share one, and of more pairs as many more (``common``).
    """

    def key(a: Column, b: Column) -> Column:
        # The upper bits hold the length, the others a hash.
        length = F.least(F.octet_length(a) + F.octet_length(b), F.lit(63)).cast("long")
        return F.shiftrightunsigned(F.xxhash64(a, b), 7) - F.shiftleft(length, 57)

    size = F.size(words)
    found = F.zip_with(F.slice(words, F.lit(1), size - 1), F.slice(words, F.lit(2), size - 1), key)
    return F.slice(F.sort_array(found), F.lit(1), changes(size) * 2 + common)


def _keys(lines: DataFrame, edits: int, share: float) -> DataFrame:
    """What near lines have in common: ``key``, with the line's ``id``."""
    words, size = F.col("words"), F.size("words")
    keys = F.array_distinct(_segment_keys(words, edits, bool(share)))
    if share:
        pairs = F.array_distinct(_pair_keys(words))
        keys = F.when(size < LONG_WORDS, keys).otherwise(F.concat(keys, pairs))
        # One character changes two words at most, so with a single edit words find all that is near in long lines.
        keys = F.when(size > LONG_WORDS + 1, pairs).otherwise(keys) if edits == 1 else keys
    split = lines.select("id", "line", F.split("line", " ").alias("words"))
    # Every line has keys; a plain explode would first compute them all to filter out lines without.
    return split.select("id", keys.alias("keys")).select("id", F.explode_outer("keys").alias("key"))


def _parted(shared: DataFrame, lines: DataFrame) -> DataFrame:
    """``shared`` (key, id, class) with frequent pairs of words replaced by keys of two pairs each.

    Near lines have two of their first pairs in common if they are given one more.
    So they still meet, but lines that have nothing else in common do not.
    """
    counted = shared.withColumn("lines", F.count("*").over(Window.partitionBy("key")))
    frequent = written(counted.where(F.col("lines") > FREQUENT).drop("lines"), "line-keys")
    words = F.split("line", " ")
    first = lines.join(frequent.select("id").distinct(), "id").where(F.size(words) >= LONG_WORDS).select("id", _pair_keys(words, 2).alias("pairs"))
    # A pair that a line has twice can be both.
    place = F.array_position("pairs", F.col("key"))
    others = F.filter("pairs", lambda pair, i: i + 1 != place)
    both = F.transform(others, lambda pair: F.xxhash64(F.least("key", pair), F.greatest("key", pair)))
    found = frequent.join(first, "id", "left").withColumn("keys", F.when(place > 0, both).otherwise(F.array("key")))
    parted = found.select(F.explode("keys").alias("key"), *(c for c in shared.columns if c != "key")).dropDuplicates(["key", "id"])
    return counted.where(F.col("lines") <= FREQUENT).drop("lines").unionByName(parted)


def _marked(lines: DataFrame, share: float) -> DataFrame:
    """``lines`` (id, copies) with what tells most lines apart before they are compared.

    Words are dealt to 256 kinds. ``marks`` has a bit for each, set if the line has
    an odd number of its words. ``size`` is the number of words and ``few`` how many
    of them may differ.
    """
    copies = F.col("copies") if "copies" in lines.columns else F.lit(1)
    words = lines.select("id", copies.alias("copies"), F.explode_outer(F.split("line", " ")).alias("word"))
    hashed = words.select("id", "copies", F.xxhash64("word").alias("word"))
    bit = "shiftleft(1L, CAST(word & 63 AS INT))"
    marks = [F.expr(f"bit_xor(IF(shiftright(word, 6) & {MARKS - 1} = {i}, {bit}, 0L))").alias(f"m{i}") for i in range(MARKS)]
    met = hashed.groupBy("id").agg(F.max("copies").alias("copies"), F.count("*").cast("int").alias("size"), *marks)
    few = changes(F.col("size")) if share else F.lit(0)
    return met.select("id", "copies", F.struct(*(f"m{i}" for i in range(MARKS)), "size", few.alias("few")).alias("marks"))


def _alike(x: str, y: str, edits: int) -> Column:
    """Whether the marks of two rows of keys allow their lines to be near.

    Each word that one line has more than the other flips a bit at most. A changed
    word flips two, or one if it is added or left out, which the sizes tell.
    """
    flips = " + ".join(f"bit_count({x}.marks.m{i} ^ {y}.marks.m{i})" for i in range(MARKS))
    longer = f"abs({x}.marks.size - {y}.marks.size)"
    # An edit of a character changes one word, or two if a blank parts or joins them, and then the sizes differ.
    edited = f"1 + least({longer}, 1)" if edits == 1 else f"{2 * edits}"
    return F.expr(f"{x}.id != {y}.id AND {flips} + {longer} <= 2 * greatest(least({x}.marks.few, {y}.marks.few), {edited})")


def _pairs(x: str, y: str) -> list[Column]:
    return [F.least(f"{x}.id", f"{y}.id").alias("a"), F.greatest(f"{x}.id", f"{y}.id").alias("b")]


def _word_signs(line: str) -> Column:
    """A line with one character for each word, so that an edit distance counts words."""
    signs = F.transform(F.split(line, " "), lambda word: F.lpad(F.hex(F.pmod(F.xxhash64(word), F.lit(50_000)) + 256), 4, "0"))
    return F.decode(F.unhex(F.array_join(signs, "")), "UTF-16BE")


def _few_swapped(changes: Column, allowed: Column) -> Column:
    """True for lines that are surely near: few words in the same places differ, and these are short."""

    def longer(a: Column, b: Column) -> Column:
        return F.when(a == b, 0).otherwise(F.greatest(F.char_length(a), F.char_length(b), F.lit(1)))

    def few(words: Column) -> Column:
        return (F.size(words) <= changes) & (F.aggregate(words, F.lit(0), lambda n, size: n + size) <= allowed)

    left, right = F.split("left", " "), F.split("right", " ")
    swapped = F.filter(F.zip_with(left, right, lambda a, b: F.coalesce(longer(a, b), F.lit(1 << 20))), lambda size: size > 0)
    return (F.size(left) == F.size(right)) & F.exists(F.array(swapped), few)


def _verified(pairs: DataFrame, lines: DataFrame, edits: int, share: float) -> DataFrame:
    """Those of the ``pairs`` whose ``lines`` are near.

    Words are compared first, as short strings; only pairs with few other words fetch their lines.
    """
    pairs = written(pairs, "line-pairs")
    met = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    signs = written(lines.join(met, "id").select("id", _word_signs("line").alias("signs")), "line-signs")
    both = pairs.join(signs.toDF("a", "left_words"), "a").join(signs.toDF("b", "right_words"), "b")
    allowed = changes(F.least(F.char_length("left_words"), F.char_length("right_words"))) if share else F.lit(0)
    both = both.withColumn("changes", allowed).withColumn("limit", F.greatest("changes", F.lit(2 * edits)))
    both = both.withColumn("differ", F.expr("levenshtein(left_words, right_words, limit)"))
    close = written(both.select("a", "b", "changes", "differ").where("differ >= 0"), "line-pairs")
    # The pairs go to the lines, which stay in their buckets.
    first = close.join(lines.select(F.col("id").alias("a"), F.col("line").alias("left")).hint("merge"), "a")
    texts = first.join(lines.select(F.col("id").alias("b"), F.col("line").alias("right")).hint("merge"), "b")
    longer = F.greatest(F.char_length("left"), F.char_length("right"))
    few = F.col("differ") <= F.col("changes")
    limit = F.when(few, F.greatest(F.floor(longer * share), F.lit(edits))).otherwise(edits).cast("int")
    texts = texts.withColumn("limit", limit)
    near = F.expr("levenshtein(left, right, limit) >= 0")
    return texts.where(_few_swapped(F.col("changes"), F.col("limit")) | near if share else near).select("a", "b")


def near_lines(lines: DataFrame, edits: int = MAX_EDITS, share: float = 0) -> DataFrame:
    """Pairs (a, b) of ids of distinct ``lines`` (id, line) within ``edits`` characters of each other.

    With a ``share`` also those that differ in a few words (see ``changes``) and
    in that share of the longer line's characters at most. ``lines`` should be
    in buckets of ``id``, so that they are not moved to be verified.
    """
    keys = _keys(lines, edits, share).join(_marked(lines, share), "id")
    met = keys.alias("x").join(keys.alias("y"), "key").where(_alike("x", "y", edits))
    return _verified(met.select(*_pairs("x", "y")).distinct(), lines, edits, share)


def near_classes(lines: DataFrame, edits: int = MAX_EDITS, share: float = 0) -> DataFrame:
    """``node`` and ``component``: the lines that pairs of ``near_lines`` tie together, without listing all pairs.

    The lines of each key are first compared with a few of them, the one with the
    most ``copies`` among these, if ``lines`` has them: others often derive from it.
    Then lines of one key that are not tied yet are compared with each other, so
    the classes are those that all pairs would give.
    """
    of_key, of_line = Window.partitionBy("key"), Window.partitionBy("id")
    keys = _keys(lines, edits, share).withColumns({"first": F.min("id").over(of_key), "last": F.max("id").over(of_key)})
    keys = written(keys.where("first != last").drop("first", "last"), "line-keys")
    shared = written(keys.join(_marked(lines.join(keys.select("id").distinct(), "id"), share), "id"), "line-keys")
    # Ids are hashes: each mask puts them in another order, whose first line is as good as drawn.
    places = [-F.col("copies"), *(F.col("id").bitwiseXOR(F.lit(mask)) for mask in MASKS)]
    drawn = [F.min(F.struct(place.cast("long").alias("place"), "id", "marks")).over(of_key) for place in places]
    compared = shared.select(F.struct("id", "marks").alias("x"), F.array(*drawn).alias("drawn")).select("x", F.explode("drawn").alias("y"))
    pairs = compared.where(_alike("x", "y", edits)).select(*_pairs("x", "y")).distinct()
    links = written(_verified(pairs, lines, edits, share), "line-links")
    tied = components(links)
    named = shared.drop("copies").join(tied, F.col("id") == F.col("node"), "left").withColumn("class", F.coalesce("component", "id")).drop("node", "component")

    def apart(keys: DataFrame) -> DataFrame:
        """Keys of lines of several classes, with the one that leads."""
        return keys.withColumns({"lead": F.min("class").over(of_key), "last": F.max("class").over(of_key)}).where("lead != last").drop("last")

    named = apart(_parted(written(apart(named).drop("lead"), "line-keys"), lines))
    named = written(named.withColumn("keys", F.collect_list("key").over(of_line)), "line-keys")
    # Lines of the class that leads a key meet only those outside it, and two lines meet at the first key they share.
    others, every = named.where("class != lead").alias("x"), named.alias("y")
    once = F.expr("(y.class = y.lead OR x.id < y.id) AND key = array_min(array_intersect(x.keys, y.keys))")
    rest = others.join(every, "key").where(_alike("x", "y", edits) & F.expr("x.class != y.class") & once).select(*_pairs("x", "y"))
    return components(links.union(_verified(rest, lines, edits, share)))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank, with its document."""
    lines = docs.select("doc_id", F.explode_outer(F.split("text", "\n")).alias("line"))
    return lines.where(F.col("line").rlike(r"(?U)\S"))


def line_classes(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Per distinct line (``id``, its hash) its class, and the document and line that stay for it."""
    # Grouped by what they are stored by, so that the texts move once.
    grouped = _lines(docs).groupBy(F.xxhash64("line").alias("id")).agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"), F.min("line").alias("line"))
    lines = bucketed(grouped, "id", "distinct_lines")
    classes = near_classes(lines.where(F.char_length("line") >= min_chars), edits, MAX_SHARE)
    named = lines.select("id", "first_doc").join(classes, F.col("id") == F.col("node"), "left")
    named = written(named.select("id", "first_doc", F.coalesce("component", "id").alias("line_class")), "line-classes")
    kept = named.groupBy("line_class").agg(F.min(F.struct("first_doc", "id")).alias("kept"))
    return named.join(kept, "line_class").select("id", "line_class", F.col("kept.first_doc").alias("kept_doc"), F.col("kept.id").alias("kept_line"))


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Per document with lines to remove: their ids, classes and the documents where they stay.

    Returns doc_id, ``removed`` (hashes of lines of which no copy stays in
    this document), ``repeats`` (hashes of lines of which the first copy
    stays here) and ``kept_in`` (documents that keep a removed line).
    """
    found = _lines(docs).groupBy("doc_id", F.xxhash64("line").alias("id")).agg(F.count("*").alias("copies"))
    classes = line_classes(docs, edits, min_chars)
    joined = found.join(classes, "id")
    stays = F.col("doc_id").eqNullSafe(F.col("kept_doc")) & (F.col("id") == F.col("kept_line"))
    marked = joined.select("doc_id", "id", "copies", "kept_doc", stays.alias("stays")).where("NOT stays OR copies > 1")
    return marked.groupBy("doc_id").agg(
        F.collect_list(F.when(~F.col("stays"), F.col("id"))).alias("removed"),
        F.collect_list(F.when(F.col("stays"), F.col("id"))).alias("repeats"),
        F.sort_array(F.collect_set(F.when(~F.col("stays"), F.col("kept_doc")))).alias("kept_in"),
        F.sum(F.col("copies") - F.col("stays").cast("long")).alias("n_removed"),
    )


def summary(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """doc_id, n_lines, n_removed and ``kept_in`` for every row of ``docs``.

    ``kept_in`` lists the documents that keep the lines removed here. A null
    text has no lines. Rows with one doc_id count as one document, null ids
    too. An empty table gives no rows, and other columns are ignored.
    """
    counts = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    counts = counts.withColumn("n_lines", F.greatest("n_lines", F.lit(0)).cast("long"))
    found = repeated_lines(docs, edits, min_chars).select(F.col("doc_id").alias("at"), "n_removed", "kept_in")
    return counts.join(found, F.col("doc_id").eqNullSafe(F.col("at")), "left").select(
        "doc_id", "n_lines", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("kept_in", F.array().cast(found.schema["kept_in"].dataType)).alias("kept_in")
    )


def without_repeats(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with the repeated lines cut from ``text``; all rows and columns stay.

    A text whose lines all stand in earlier documents becomes empty.
    """
    found = repeated_lines(docs, edits, min_chars).select(F.struct(F.col("doc_id").alias("at"), "removed", "repeats").alias("_repeats"))
    lines = F.split("text", "\n")
    removed, repeats = F.col("_repeats.removed"), F.col("_repeats.repeats")

    def stays(line: Column, i: Column) -> Column:
        key = F.xxhash64(line)
        again = F.array_contains(repeats, key) & (F.array_position(lines, line) <= i)
        return ~(F.array_contains(removed, key) | again)

    cut = F.when(F.col("_repeats").isNull(), F.col("text")).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    # The columns of the documents travel as one, so none can clash.
    rows = docs.select(F.col("doc_id"), F.col("text"), F.struct(*map(F.col, docs.columns)).alias("_row"))
    joined = rows.join(found, F.col("doc_id").eqNullSafe(F.col("_repeats.at")), "left")
    return joined.select(*(cut.alias(c) if c == "text" else F.col("_row").getField(c).alias(c) for c in docs.columns))

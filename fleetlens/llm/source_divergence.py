"""How the sources of a language differ in their words.

Words are counted per language and source. Each source is compared with every
other source of its language, and with the language as a whole, of which the
words that it uses more than others are listed.

Those words are found by dominance. A word that occurs more often in the source,
less often in the language and comes earlier in the alphabet than another ranks
above it, whatever the totals. Each partition only keeps words that fewer than
``top`` others rank above so; these skybands are merged and ranked exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import written
from fleetlens.llm.texts import blocks

# Words in fewer documents of a language are not compared.
MIN_DOCUMENTS = 3
TOP = 200
# Shares are whole numbers of this part.
PARTS = 1_000_000_000
# Words that a task counts before it hands them on, which bounds its memory.
HELD_WORDS = 400_000
# Words compared at once.
BLOCK = 1_000

# Letters A-Z become lower case; all other ASCII characters part words.
TERM_BYTES = bytes(c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
COUNTS = "lang string, source string, term string, count long, documents long"


def count_terms(docs: DataFrame) -> DataFrame:
    """Partial counts of every word by lang and source, and of the documents that have it.

    Each lang and source also has a row with a null term.
    """

    def held(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> pa.RecordBatch:
        rows = [(*group, None, 0, 0) for group in counts]
        rows += [(*group, term.decode(), n, found[term]) for group, (words, found) in counts.items() for term, n in words.items()]
        kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["lang", "source", "term", "count", "documents"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for part, texts in blocks(batches):
            for lang, source, text in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), texts):
                words, found = counts.setdefault((lang, source), (Counter(), Counter()))
                terms = text.translate(TERM_BYTES).split()
                words.update(terms)
                found.update(set(terms))
            if sum(len(words) for words, _ in counts.values()) > HELD_WORDS:
                yield held(counts)
                counts = {}
        if counts:
            yield held(counts)

    named = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")), "text")
    return named.mapInArrow(run, COUNTS)


def kept_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """count and ``lang_count`` of the kept words of each lang and source that has them.

    ``first`` marks one row per word of a lang. Each lang and source also has a
    row with a null term. One shuffle by word serves all the sums.
    """
    dealt = count_terms(docs).repartition("lang", "term")
    counts = dealt.groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    term = Window.partitionBy("lang", "term")
    known = counts.withColumns({"lang_count": F.sum("count").over(term), "found": F.sum("documents").over(term), "least": F.min("source").over(term)})
    kept = known.where((F.col("found") >= min_documents) | F.col("term").isNull())
    return kept.select("lang", "source", "term", "count", "lang_count", (F.col("source") == F.col("least")).alias("first"))


def share(count: Column, total: Column) -> Column:
    """1 + floor(``PARTS`` * count / total) without products that outgrow a long: by long division, three digits at a time."""
    rest, out = count, F.lit(0).cast("long")
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + F.call_function("div", rest, total)
        rest = rest % total
    return out + 1


def distance(p: Column, q: Column) -> Column:
    """How far a share is from the expected one ``q``: the squared difference over ``q``, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def totals(kept: DataFrame) -> DataFrame:
    """Per lang and source its number of words ``n``, with ``lang_n`` and the number ``v`` of kept words of the lang.

    ``absent`` is the share of a word that the source does not have.
    """
    named = F.col("term").isNotNull()
    sizes = kept.groupBy("lang", "source").agg(
        F.coalesce(F.sum(F.when(named, F.col("count"))), F.lit(0)).alias("n"), F.count_if(named & F.col("first")).alias("firsts")
    )
    lang = Window.partitionBy("lang")
    known = sizes.withColumns({"lang_n": F.sum("n").over(lang), "v": F.sum("firsts").over(lang)}).drop("firsts")
    return known.withColumn("absent", F.when(F.col("v") > 0, share(F.lit(1), F.col("n") + F.col("v"))))


def source_pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Per lang, source and ``item``, another source of the lang, the sum of the distances over all kept words.

    ``shares`` has the share ``p`` of every word in the sources that have it.
    Most words are missing in most sources, so sources are first compared as if
    they had no words at all. Each word of one adds what it changes, counted
    per distinct share, and words that both have what is left to change.
    """
    own = groups.select("lang", F.col("source").alias("a"), F.col("absent").alias("za"), "v")
    other = groups.select("lang", F.col("source").alias("b"), F.col("absent").alias("zb"))
    pairs = own.join(other, "lang").where("a != b")
    p, q, za, zb = map(F.col, ("p", "q", "za", "zb"))
    found = [pairs.select("lang", "a", "b", F.coalesce(F.col("v") * distance(za, zb), F.lit(0)).alias("value"))]
    equal = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("words"))
    for side, change in (("a", distance(p, zb)), ("b", distance(za, p))):
        changed = pairs.join(equal.withColumnRenamed("source", side), ["lang", side])
        found.append(changed.select("lang", "a", "b", (F.col("words") * (change - distance(za, zb))).alias("value")))
    left = shares.select("lang", "term", F.col("source").alias("a"), "p", F.col("absent").alias("za"))
    right = shares.select("lang", "term", F.col("source").alias("b"), F.col("p").alias("q"), F.col("absent").alias("zb"))
    both = left.join(right, ["lang", "term"]).where("a != b")
    found.append(both.select("lang", "a", "b", (distance(p, q) - distance(p, zb) - distance(za, q) + distance(za, zb)).alias("value")))
    summed = [part.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")) for part in found]
    every = summed[0].union(summed[1]).union(summed[2]).union(summed[3])
    return every.groupBy("lang", F.col("a").alias("source"), F.col("b").alias("item")).agg(F.sum("value").alias("value"))


def skyband(words: pd.DataFrame, top: int) -> pd.DataFrame:
    """The rows of one source that fewer than ``top`` others dominate.

    A word dominates those of at most its ``count`` and at least its
    ``lang_count`` that come later in the alphabet. Dominance passes on, so new
    words are only compared with kept ones.
    """
    words = words.sort_values(["count", "lang_count", "term"], ascending=[False, True, True])  # no word is dominated by a later one
    common, place = words["lang_count"].to_numpy(), np.unique(words["term"].to_numpy(), return_inverse=True)[1]

    def above(known: np.ndarray, new: np.ndarray) -> np.ndarray:
        return (common[known] <= common[new, None]) & (place[known] < place[new, None])

    kept = np.zeros(0, np.int64)
    for start in range(0, len(words), BLOCK):
        new = np.arange(start, min(start + BLOCK, len(words)))
        new = new[above(kept[: 4 * top], new).sum(axis=1) < top]  # the strongest words settle most cases
        new = new[above(kept, new).sum(axis=1) + np.tril(above(new, new), -1).sum(axis=1) < top]
        kept = np.append(kept, new)
    return words.iloc[kept]


def skybands(kept: DataFrame, top: int = TOP) -> DataFrame:
    """The words of every source that fewer than ``top`` others in their partition dominate."""

    def reduced(frames: list[pd.DataFrame]) -> pd.DataFrame:
        groups = pd.concat(frames).groupby(["lang", "source"], sort=False)
        return pd.concat([skyband(group, top) for _, group in groups])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, new = [], 0
        for frame in frames:
            if len(frame):
                held.append(frame)
                new += len(frame)
            if new > HELD_WORDS:
                held, new = [reduced(held)], 0
        if held:
            yield reduced(held)

    words = kept.where("term IS NOT NULL").select("lang", "source", "term", "count", "lang_count")
    return words.mapInPandas(run, words.schema)


def telling_words(kept: DataFrame, groups: DataFrame, top: int = TOP) -> DataFrame:
    """Per lang and source the words that it uses more than its lang does, with their distances."""
    p = share(F.col("count") + 1, F.col("n") + F.col("v"))
    q = share(F.col("lang_count") + 1, F.col("lang_n") + F.col("v"))
    found = skybands(kept, top).join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    return found.where("p > q").select("lang", "source", "item", distance(F.col("p"), F.col("q")).alias("value"))


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP) -> DataFrame:
    """lang, source, part, item, value and rank for every source of ``docs``.

    Part ``pair`` has every other source of the lang with its distance, part
    ``term`` the ``top`` words that tell the source from its lang. Ranks go from
    the largest value down, equal ones in the order of their UTF-8 bytes.

    A null lang, source or text is an empty one, which is a group like any
    other. Each row is a document, repeated ones too. A source without kept
    words is at distance from those that have some; a lang without kept words
    has distances of 0. An empty table gives no rows, and other columns are
    ignored.
    """
    kept = written(kept_terms(docs, min_documents), "kept-terms")
    groups = written(totals(kept), "source-totals")
    shares = kept.where("term IS NOT NULL").join(groups, ["lang", "source"]).select("lang", "source", "term", share(F.col("count") + 1, F.col("n") + F.col("v")).alias("p"), "absent")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_pairs(shares, groups).withColumn("rank", F.row_number().over(order))
    # Each partition hands on its first words alone, so a source with much of the corpus does not fill a task.
    terms = telling_words(kept, groups, top).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    parts = [found.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank") for name, found in (("pair", pairs), ("term", terms))]
    return parts[0].union(parts[1])

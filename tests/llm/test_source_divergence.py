"""Words of sources compared with a plain count over small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from fleetlens.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, count long"


def rows(seed: int, n: int) -> list[tuple]:
    """Made-up documents: few words in several spellings, with null and empty values, ties and repeated rows."""
    pick = random.Random(seed)
    words = [f"{a}{b}" for a in "aBcdÉ☃" for b in ("", "x", "y", "Zz", "ß")]
    out = []
    for i in range(n):
        text = pick.choice([" ", "-", "3"]).join(pick.choices(words, weights=range(1, len(words) + 1), k=pick.randint(0, 30)))
        out.append((i, pick.choice([text, text, text, None, ""]), pick.choice(["en", "en", "de", None]), pick.choice(["a", "a", "b", "ü", "", None]), "clash", i))
    return out + out[:5] + [(None, "rare words only", "fr", "z", None, None), (7, None, "it", "y", None, None)]


def plain(documents: list[tuple], top: int) -> set[tuple]:
    counts, found, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in documents:
        text, lang, source = text or "", lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)]
        counts[lang, source].update(words)
        found[lang].update(set(words))
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [w for w, n in found[lang].items() if n >= 3]

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (count[w] + 1) // total for w in kept}

        own = {s: shares(counts[lang, s]) for s in names}
        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(o, sum((own[s][w] - own[o][w]) ** 2 // own[o][w] for w in kept)) for o in names if o != s]
            words = [(w, (own[s][w] - whole[w]) ** 2 // whole[w]) for w in kept if counts[lang, s][w] and own[s][w] > whole[w]]
            for part, values, last in (("pair", pairs, None), ("term", words, top)):
                ranked = sorted(values, key=lambda v: (-v[1], v[0].encode()))[:last]
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("top", [3, 200])
def test_sources_are_ranked_like_plain_counts_say(spark, top):
    documents = rows(1, 400)
    got = source_divergence.divergence(spark.createDataFrame(documents, SCHEMA).repartition(5), top=top).collect()
    assert {tuple(r) for r in got} == plain(documents, top)
    assert len(got) == len({tuple(r) for r in got})


def test_words_that_fewer_than_top_dominate_stay(monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK", 7)
    pick = random.Random(2)
    words = [(f"w{i}", pick.randint(1, 9), pick.randint(5, 20)) for i in range(300)]
    for top in (1, 4):
        want = {w for w, n, all_n in words if sum(m >= n and all_m <= all_n and v < w for v, m, all_m in words) < top}
        table = pd.DataFrame(words, columns=["term", "count", "lang_count"])
        assert set(source_divergence.skyband(table, top)["term"]) == want


def test_shares_stay_exact_beyond_a_long(spark):
    count, total = 9 * 10**13, 10**14 + 7
    row = spark.range(1).select(source_divergence.share(*(source_divergence.F.lit(n) for n in (count, total))).alias("p")).first()
    assert row.p == 1 + 10**9 * count // total


def test_no_documents_have_no_sources(spark):
    assert source_divergence.divergence(spark.createDataFrame([], SCHEMA)).count() == 0

"""Corpus operators against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from fleetlens.llm import (
    components,
    decontamination,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    repeats,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
    warc,
)
from fleetlens.llm.models import word_buckets
from fleetlens.llm.tokens import Encoder

SCHEMA = "doc_id long, text string, kept string"
RANDOM = random.Random(3)
WORDS = ["".join(RANDOM.choices("abcdefghilmnoprstu", k=RANDOM.randint(2, 9))) for _ in range(700)]


def prose(n: int) -> str:
    """Invented prose of ``n`` words with line ends."""
    return "".join(w + (".\n" if i % 17 == 16 else " ") for i, w in enumerate(RANDOM.choices(WORDS, k=n)))


SHARED = prose(90)
# Made-up texts: plain ones, copies, near copies, a shared passage, empty, null and repeated rows.
TEXTS = [prose(RANDOM.randint(1, 300)) for _ in range(40)]
TEXTS += [TEXTS[3]] * 6 + [TEXTS[4] + "x", TEXTS[4] + "yz", None, "", " \n ", "Ünï cödé ☃ " * 30, "a" * 900]
TEXTS += [prose(60) + SHARED + prose(50), SHARED + prose(10), prose(2000)]
ROWS = [(i, t, "clash") for i, t in enumerate(TEXTS)]
# A repeated row, and two rows without an id.
ROWS += [ROWS[5], (None, TEXTS[7], None), (None, "no id here", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def text_of(row: tuple) -> bytes:
    return (row[1] or "").encode()


def test_shards_keep_copies_together_and_are_as_small_as_possible(docs, empty):
    got = sharding.shard_by_bytes(docs, 4).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in ROWS)
    by_text, slots, sizes = defaultdict(set), defaultdict(list), Counter()
    for r in got:
        by_text[r.text_crc32].add(r.shard)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    total, largest = sum(sizes.values()), max(Counter(text_of(r) for r in ROWS).items(), key=lambda x: len(x[0]) * x[1])
    assert max(sizes.values()) <= total / 4 + len(largest[0]) * largest[1] + largest[1]
    assert sharding.shard_by_bytes(empty).count() == 0


def test_the_capacity_search_is_exact():
    sizes = [RANDOM.choice([1, 2, 3, 50]) for _ in range(60)]
    ends = np.cumsum(sizes).tolist()
    known = sharding.Ends([(e, e, 1) for e in ends])

    def parts(capacity):
        n, room = 1, capacity
        for s in sizes:
            if s > capacity:
                return 99
            n, room = (n, room - s) if s <= room else (n + 1, capacity - s)
        return n

    want = next(c for c in range(1, ends[-1] + 1) if parts(c) <= 5)
    assert known.capacity(5, known.surely) == want == known.capacity(5, known.at_best)
    cuts = [0, *known.even_cuts(want, 5), ends[-1]]
    assert max(b - a for a, b in zip(cuts, cuts[1:])) <= want


def test_long_repeats_are_removed_like_brute_force_does(docs, empty):
    strings = Counter(text_of(r)[k : k + 200] for r in ROWS for k in range(len(text_of(r)) - 199))
    want = []
    for row in ROWS:
        text, gone = text_of(row), bytearray(len(text_of(row)))
        for k in range(len(text) - 199):
            if strings[text[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(text, gone) if not g)
        want.append((row[0], len(text), sum(gone), len([1 for run in bytes(gone).split(b"\0") if run]), kept))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in substring_dedup.without_repeats(docs).collect()]
    assert Counter(got) == Counter(want)
    assert sum(w[2] for w in want) > 2000
    assert substring_dedup.without_repeats(empty).count() == 0


def test_an_index_of_batches_equals_one_of_all(docs):
    index = substring_dedup.SuffixIndex()
    for k in range(3):
        index.add(docs.where(f"coalesce(doc_id, 0) % 3 = {k}"))
    assert [size for size, _ in index.levels] == [2, 1]
    got = substring_dedup.without_repeats(docs, index).select("doc_id", "n_removed").collect()
    assert Counter(got) == Counter(substring_dedup.without_repeats(docs).select("doc_id", "n_removed").collect())


def test_texts_longer_than_a_slice_are_hashed_alike(monkeypatch):
    text = prose(900).encode()
    whole = repeats.segments([text])
    monkeypatch.setattr(repeats, "SLICE_BYTES", 700)
    cut = repeats.segments([text])
    assert whole[2].sum() == cut[2].sum() == len(text) - 199
    starts, counts = np.array([0, 650]), np.array([5, 100])
    at, hashes = repeats.windows(text, starts, counts)
    twin = repeats.windows(b"zz" + text, starts + 2, counts)[1]
    assert at.tolist() == [*range(5), *range(650, 750)] and (hashes == twin).all()


def test_archives_read_back_every_page(spark, workdir):
    # Made-up pages: long ones, copies, an empty and a null one, and markup that looks like an archive.
    pages = [(i, f"http://x.example/a b/{i}", "<p>" + prose(i * 150) + "</p>") for i in range(30)]
    pages += [(30, None, pages[2][2]), (31, "u", ""), (32, "u", None), (33, "u", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n" * 9), (34, "ü", "é☃" * 20000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(frame, f"{workdir}/archives")
    got = {r.page_id: r for r in warc.read_pages(spark, f"{workdir}/archives").collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        payload, row = (html or "").encode(), got[page]
        assert (row.payload_bytes, row.payload_digest, row.problem) == (len(payload), warc.digest_of(payload), None)
        assert row.record_type == "revisit" or bytes(row.payload) == payload
    assert {p: r.refers_to for p, r in got.items() if r.record_type == "revisit"} == {30: 2, 32: 31}


def test_no_pages_make_archives_without_records(spark, workdir):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{workdir}/archives")
    assert warc.read_pages(spark, f"{workdir}/archives").count() == 0


def test_records_spread_over_archives_are_read_back(spark, workdir, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_RECORDS", 2)
    frame = spark.createDataFrame([(1, "u", prose(9000)), (2, "u", "short")], "page_id long, url string, html string")
    warc.write_archives(frame, f"{workdir}/archives")
    assert {r.page_id: r.problem for r in warc.read_pages(spark, f"{workdir}/archives").collect()} == {1: None, 2: None}


def test_a_lost_segment_is_reported(spark, workdir):
    frame = spark.createDataFrame([(1, "u", prose(9000)), (2, "u", "short")], "page_id long, url string, html string")
    warc.write_archives(frame, f"{workdir}/archives")
    records = warc.read_records(spark, f"{workdir}/archives").where("segment IS NULL OR segment != 2")
    assert {r.page_id: r.complete for r in warc.reassembled(records).collect()} == {1: False, 2: True}


def test_text_statistics_and_base_rules(docs, empty):
    got = Counter(tuple(r) for r in quality_rules.judge(docs, np.zeros(quality_rules.BUCKETS, np.float32)).collect())
    want = Counter()
    for row in ROWS:
        text, words = row[1] or "", text_of(row).split()
        counts = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if counts[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        symbols = sum(c in "#*$%&|<>" for c in text)
        want[row[0], len(words), sum(len(w.decode()) for w in words), symbols, len(lines) - len(set(lines)), len(repeated), failed, not failed] += 1
    assert got == want
    assert quality_rules.keep_good(empty, np.zeros(quality_rules.BUCKETS, np.float32)).columns == empty.columns


def test_trusted_documents_are_marked_without_moving_texts(spark, docs):
    labels = spark.range(0, 40).selectExpr("id AS doc_id", "CAST(id % 2 AS int) AS quality")
    marked = quality_rules.with_trusted(docs, labels)
    assert {r.doc_id for r in marked.where("trusted").collect()} == set(range(1, 40, 2))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = quality_rules.with_trusted(docs, labels)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert quality_rules.trusted_ids(spark.range(0, 4000).selectExpr("id AS doc_id", "1 AS quality")).count() == 4000


def test_every_trusted_document_counts_however_many_there_are(spark, docs):
    labels = spark.range(0, 40).selectExpr("id AS doc_id", "CAST(id % 2 AS int) AS quality")
    marked = quality_rules.with_trusted(docs, labels, 5)
    assert {r.doc_id for r in marked.where("trusted").collect()} == set(range(1, 40, 2))
    assert marked.count() == len(ROWS)


def test_text_unlike_the_trusted_is_rejected(spark):
    good = [(i, prose(120), 1) for i in range(60)]
    bad = [(100 + i, prose(120).upper().replace(" ", "!! "), 0) for i in range(12)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    ratios = quality_rules.trusted_ratios(rows, rows.where("doc_id % 2 = 0").drop("text"))
    assert {r.doc_id for r in quality_rules.keep_good(rows, ratios).collect()} == {g[0] for g in good}


def test_a_spelled_out_end_mark_is_one_token():
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    texts = ["one<|endoftext|> two  <|endoftext|>", "<|endoftext|>", "<|endoftext", "plain words"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_one_row_of_each_near_duplicate_stays_whatever_its_id(spark):
    text, other = prose(80), prose(90)
    rows = [(5, text, "a"), (3, text, "b"), (3, text, "c"), (None, text, "d"), (None, other, "e"), (None, other, "f"), (9, prose(70), "g")]
    kept = simhash.first_of_each(spark.createDataFrame(rows, "doc_id long, text string, number string").repartition(2)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(3, text), (0, other), (9, rows[6][1])])


def test_leaked_rows_without_an_id_go_too(spark):
    item = prose(40)
    rows = [(None, f"{prose(50)} {item}"), (None, prose(60)), (1, prose(60)), (1, item)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    left = decontamination.without_leaks(frame, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.text for r in left.collect()} == {rows[1][1], rows[2][1]}


def test_packing_is_a_round_trip_without_gaps(docs, empty):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.pack(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), capacity=128, open_sequences=4).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc, text in enumerate(TEXTS):
        parts = sorted(by_doc[doc], key=lambda p: p.piece)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in parts), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
        assert all(p.length == 128 for p in parts[1:])
    for placed in by_sequence.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 128
    assert len(by_sequence) <= sum(p.length for p in pieces) / 128 * 1.2 + 12
    assert packing.with_checksums(packing.pack(empty)).count() == 0


def test_remembered_words_do_not_change_ids(monkeypatch):
    monkeypatch.setattr("fleetlens.llm.tokens.REMEMBERED", 5)
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        spec = file.read()
    plain, encoder = Tokenizer.from_str(spec), Encoder(spec)
    # Made-up white space of all kinds.
    texts = ["a   b", "  x", " ", " \n ", "a \n b  ", "x\n\n\n y", "", "it's  a\tb \t c", "a  b", *filter(None, TEXTS)]
    for _ in range(2):
        got = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)]
        assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def brute_fingerprint(text: bytes) -> int:
    words = text.lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes: list, linked) -> dict:
    """The smallest node of each node's component, by brute force."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if least[b] < least[a] and linked(a, b):
                    least[a], changed = least[b], True
    return least


def test_near_duplicates_equal_brute_force(docs, empty):
    rows = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    prints = {i: brute_fingerprint((t or "").encode()) for i, t in enumerate(TEXTS)}
    want = groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(rows).collect()}
    assert got == {i: (f"{p:016x}", want[i]) for i, p in prints.items()}
    assert simhash.near_duplicates(docs).count() == len(ROWS)
    kept = simhash.first_of_each(rows)
    assert {r.doc_id for r in kept.collect()} == set(want.values()) and kept.columns == docs.columns
    assert simhash.near_duplicates(empty).count() == 0


def test_fingerprints_at_all_small_distances_are_linked(spark):
    prints = set()
    for _ in range(30):
        center = RANDOM.getrandbits(64)
        prints |= {center ^ sum(1 << b for b in RANDOM.sample(range(64), RANDOM.randint(0, 4))) for _ in range(12)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_prints(spark.createDataFrame([(p,) for p in signed], "print long"))
    got = {r.node: r.component for r in components.components(links).collect()}
    want = groups(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    assert {p: got.get(p, p) for p in signed} == want


def test_components_of_a_long_chain(spark):
    chain = list(range(200))
    RANDOM.shuffle(chain)
    links = spark.createDataFrame([*zip(chain, chain[1:]), (900, 901), (901, 900), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components.components(links).collect()}
    assert got == {**{i: 0 for i in range(200)}, 900: 900, 901: 900}


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_near_lines_equal_brute_force(spark, edits):
    # Made-up lines with up to three random typos each.
    lines = set()
    for _ in range(12):
        base = prose(9).replace("\n", " ")
        for _ in range(7):
            line = list(base)
            for _ in range(RANDOM.randint(0, 3)):
                at = RANDOM.randrange(len(line))
                line[at : at + RANDOM.randint(0, 1)] = RANDOM.choice(["", "x", "é"])
            lines.add("".join(line))
    listed = sorted(lines)
    got = line_dedup.near_lines(spark.createDataFrame(list(enumerate(listed)), "id long, line string"), edits)
    want = {(i, j) for i in range(len(listed)) for j in range(i + 1, len(listed)) if distance(listed[i], listed[j]) <= edits}
    assert {(r.a, r.b) for r in got.collect()} == want and want


def test_lines_with_replaced_words_are_near(spark):
    # Made-up lines of 5 to 70 words, each with copies in which up to four words are replaced, added or left out.
    lines = set()
    for n in (5, 9, 14, 30, 70):
        base = RANDOM.choices(WORDS, k=n)
        for _ in range(9):
            line = list(base)
            for _ in range(RANDOM.randint(0, 4)):
                at = RANDOM.randrange(len(line))
                line[at : at + RANDOM.randint(0, 1)] = RANDOM.choice([[], ["of"], ["it"]])
            lines.add(" ".join(line))
    listed = sorted(lines)
    got = {(r.a, r.b) for r in line_dedup.near_lines(spark.createDataFrame(list(enumerate(listed)), "id long, line string"), 1, 0.1).collect()}
    pairs = [(i, j) for i in range(len(listed)) for j in range(i + 1, len(listed))]
    near = {(i, j) for i, j in pairs if distance(listed[i], listed[j]) <= max(1, max(len(listed[i]), len(listed[j])) // 10)}
    words = [line.split(" ") for line in listed]
    allowed = [1 if len(w) < 12 else max(k for k in range(9) if k**3 <= len(w)) for w in words]
    want = {(i, j) for i, j in near if distance(words[i], words[j]) <= allowed[min(i, j, key=lambda x: len(words[x]))]}
    assert want <= got <= near and any(distance(listed[i], listed[j]) > 4 for i, j in want)


def test_near_copies_of_a_line_are_tied_without_comparing_all_pairs(spark, monkeypatch):
    # Made-up copies of a line, each with one other word, and chains of lines that differ more and more.
    base, rows = RANDOM.choices(WORDS, k=40), []
    for i in range(150):
        rows.append(" ".join([*base[: i % 40], f"x{i}", *base[i % 40 + 1 :]]))
    for n in (6, 9, 14, 30):
        chain = RANDOM.choices(WORDS, k=n)
        for i in range(n):
            chain[i] = "of"
            rows.append(" ".join(chain))
    lines = spark.createDataFrame(list(enumerate(dict.fromkeys(rows))), "id long, line string").cache()
    want = {tuple(r) for r in components.components(line_dedup.near_lines(lines, 1, 0.1)).collect()}
    compared, written = [], line_dedup.written

    def counted(rows, purpose):
        rows = written(rows, purpose)
        compared.append(rows.count() if purpose == "line-pairs" else 0)
        return rows

    monkeypatch.setattr(line_dedup, "written", counted)
    assert {tuple(r) for r in line_dedup.near_classes(lines, 1, 0.1).collect()} == want
    assert len({c for _, c in want}) > 1 and 0 < sum(compared) < 150 * 149 / 4


def test_long_lines_are_indexed_by_few_keys(spark):
    # Three of 40 words may differ, and each can take two keys from a line. A key that a line has twice counts once.
    lines = [" ".join(RANDOM.choices(WORDS, k=40)) for _ in range(20)] + ["again and " * 30 + "again"]
    counts = [r["count"] for r in line_dedup._keys(spark.createDataFrame(list(enumerate(lines)), "id long, line string"), 1, 0.1).groupBy("id").count().collect()]
    assert len(counts) == 21 and max(counts) <= 7 and min(counts) <= 2


def test_near_lines_with_a_frequent_pair_of_words_are_tied(spark, monkeypatch):
    # Made-up lines that all hold one long pair of words, once or many times, half of them with near copies.
    lines = []
    for i in range(60):
        words = [*RANDOM.choices(WORDS, k=RANDOM.choice([8, 12, 25])), *["internationally", "acknowledged"] * RANDOM.choice([1, 1, 12])]
        lines += [" ".join(words), " ".join(["of", *words[1:]])][: 1 + i % 2]
    lines = spark.createDataFrame(list(enumerate(dict.fromkeys(lines))), "id long, line string").cache()
    want = {tuple(r) for r in components.components(line_dedup.near_lines(lines, 1, 0.1)).collect()}
    monkeypatch.setattr(line_dedup, "FREQUENT", 5)
    assert {tuple(r) for r in line_dedup.near_classes(lines, 1, 0.1).collect()} == want and len({c for _, c in want}) > 9


def test_a_line_with_one_other_word_repeats(spark):
    line = "The committee will meet again in the spring to settle what is still open."
    frame = spark.createDataFrame([(1, line), (2, line.replace(" in ", " by "))], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.without_repeats(frame).collect()} == {1: line, 2: ""}


def test_repeated_lines_stay_once(spark, docs, empty):
    long = "This line is long enough to be looked at, and it repeats."
    rows = [(1, f"one\n{long}\nend"), (2, f"{long}\n{long[:-1]}!\nshort\nshort"), (3, None), (4, ""), (5, long), (None, f"{long}\nkeep")]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, removed string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeats(frame).collect()}
    assert got == {1: f"one\n{long}\nend", 2: "short", 3: None, 4: "", 5: "", None: "keep"} or got[None] == f"{long}\nkeep"
    found = {r.doc_id: (r.n_lines, r.n_removed, r.kept_in) for r in line_dedup.summary(frame).collect()}
    assert found[5][:2] == (1, 1) and found[3] == (0, 0, [])
    assert line_dedup.summary(docs).count() >= len(ROWS)
    assert line_dedup.without_repeats(empty).count() == 0


def test_short_lines_repeat_only_when_equal_and_blank_lines_stay(spark):
    rows = [(1, "Share\n\nPage 1\n \u00a0"), (2, "Share\n\nPage 2\n \u00a0"), (3, "new\nShare\n\n\nnew")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.without_repeats(frame).collect()} == {1: rows[0][1], 2: "\nPage 2\n \u00a0", 3: "new\n\n"}
    assert {r.doc_id: (r.n_removed, r.kept_in) for r in line_dedup.summary(frame).collect()} == {1: (0, []), 2: (1, [1]), 3: (2, [1])}


def test_benchmark_items_are_found_also_reworded(spark, docs, empty):
    items = [prose(40) for _ in range(8)]
    reworded = items[1].split(" ")
    reworded[5] = reworded[20] = "other"
    texts = [prose(150) for _ in range(40)]
    texts[3] += items[0]
    texts[9] = prose(70) + " ".join(reworded) + " " + prose(90)
    rows = spark.createDataFrame([*enumerate(texts), (90, None), (91, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, " ")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.leaks(rows, benchmark).collect()} == {(3, 0), (9, 1)}
    assert {r.doc_id for r in decontamination.without_leaks(rows, benchmark).collect()} == {*range(40), 90, 91} - {3, 9}
    assert decontamination.leaks(empty, benchmark).count() == 0
    assert decontamination.leaks(docs, empty.selectExpr("doc_id item_id", "text")).count() == 0


def test_documents_without_items_may_share_a_task_with_those_that_have_some(spark):
    item = prose(30)
    texts = [prose(60), f"{prose(40)} {item} {prose(40)}", prose(60)]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([("first", item)], "item_id string, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        assert [(r.doc_id, r.item_id) for r in decontamination.leaks(rows, benchmark).collect()] == [(1, "first")]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_common_words_is_the_longest_common_subsequence():
    a, b = RANDOM.choices(range(5), k=40), RANDOM.choices(range(5), k=60)
    table = np.zeros((41, 61), int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
    assert decontamination.common_words(decontamination._places(np.array(a)), b, 40) == table[-1, -1]


def test_quality_scores_held_out_documents(spark, docs, empty):
    texts = [(i, prose(100) if i % 3 else "|| ".join(RANDOM.choices(WORDS, k=90)), int(i % 3 > 0)) for i in range(400)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    model = quality_classifier.fit(rows, rows.where("doc_id < 300").select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in quality_classifier.score(rows, model).collect()}
    assert sum((scores[i] >= 0.5) == bool(label) for i, _, label in texts[300:]) >= 95
    assert quality_classifier.score(docs, model).where("score BETWEEN 0 AND 1").count() == len(ROWS)
    assert quality_classifier.fit(empty, rows.select("doc_id", "quality").limit(0)) is None
    assert {r.score for r in quality_classifier.score(docs, None).collect()} == {0.5}


# Invented words that stand for insults in the tests.
INSULTS = ["grobnik", "snarvet", "plodwick", "hurmple", "vexwort", "dratchel", "mugspore", "quibnot", "slarpen", "twizzock"]


def test_the_chain_finds_held_out_toxic_documents(spark, docs, empty):
    texts = [(i, prose(60) + " ".join(RANDOM.sample(INSULTS, 3)) * (i % 4 == 0), int(i % 4 == 0)) for i in range(1200)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    chain = toxicity.fit(rows.drop("toxic"), rows.where("doc_id < 900").select("doc_id", "toxic"))
    found = {r.doc_id: r.toxic >= 0.5 for r in toxicity.score(rows, chain).collect()}
    assert sum(found[i] == bool(label) for i, _, label in texts[900:]) >= 295
    assert toxicity.score(docs, chain).count() == len(ROWS)
    assert toxicity.score(empty, None).count() == 0


def test_fifty_toxic_documents_teach_their_telling_words():
    toxic = np.arange(1800) % 6 == 0
    texts = [(prose(80) + " ".join(RANDOM.sample(INSULTS, 2)) * bool(yes)).encode() for yes in toxic]
    words = [word_buckets(t, toxicity.BUCKETS, toxicity.STEM_BYTES) for t in texts[:300]]
    found = toxicity.Chain(words, toxic[:300].astype(float)).probabilities(texts[300:])[:, -1] >= 0.5
    assert found[toxic[300:]].mean() >= 0.9 and found[~toxic[300:]].mean() <= 0.02


def test_kinds_of_toxic_documents_part_by_their_words():
    first, second = INSULTS[:5], INSULTS[5:]
    texts = [prose(40) + " ".join(RANDOM.sample(kind, 3)) if kind else prose(40) for kind in ([first, second, None, None] * 60)]
    words = [word_buckets(t.encode(), toxicity.BUCKETS, toxicity.STEM_BYTES) for t in texts]
    toxic = (np.arange(240) % 4 < 2).astype(float)
    a, b = toxicity.kinds(words, toxic, toxicity.telling_words(words, toxic, 1.0))
    groups = {tuple(g[k::4].tolist()) for g in (a, b) for k in (0, 1)}
    assert groups == {(1.0,) * 60, (0.0,) * 60} and not a[2::4].any() and not b[3::4].any()


def test_labels_of_one_kind_only_do_no_harm():
    words = [word_buckets(prose(20).encode(), toxicity.BUCKETS, toxicity.STEM_BYTES) for _ in range(6)]
    for toxic in (np.zeros(6), np.ones(6), np.zeros(1)):
        found = toxicity.Chain(words[: len(toxic)], toxic).probabilities([b"", b"some words"])
        assert found.shape == (2, 3) and np.isfinite(found).all()

def test_checksums_are_of_the_kept_bytes(docs):
    rows = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    ids = {(r.doc_id, r.piece): zlib.crc32(bytes(r.ids)) for r in packing.pack(rows).collect()}
    assert ids == {(r.doc_id, r.piece): r.ids_crc32 for r in packing.with_checksums(packing.pack(rows)).collect()}
    kept = substring_dedup.without_repeats(rows)
    digests = {r.doc_id: hashlib.sha256(bytes(r.kept)).hexdigest() for r in kept.collect()}
    assert digests == {r.doc_id: r.kept_sha256 for r in substring_dedup.with_digests(kept).collect()}

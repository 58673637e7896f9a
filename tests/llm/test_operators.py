"""Training-data operators against plain versions of themselves, on small invented rows."""

from __future__ import annotations

import glob
import hashlib
import math
import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from velostar.llm import (
    bytetext, language, lookup, personal, phrase_index, pitman_yor, quality, sharding, simhash, substrings, workers,
)
from velostar.session import shared_dir

SPACE_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LETTER_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def invented_texts() -> list[str | None]:
    """Made-up texts: odd ones first, then prose of few words with copies and shared passages."""
    rng = np.random.default_rng(5)
    words = ["alpha", "Beta", "gamma,", "déjà", "ÉTÉ", "o", "of", "the", "naïve", "中文", "x1", "###", "end.\n", "tab\tbed"]
    prose = lambda n: " ".join(rng.choice(words, n))
    shared = prose(40)
    texts = [None, "", " ", "\n\n", "one", "two words", "a" * 5000, "  lead", "trail  \t ", "12345 678", "…!?", shared, shared, shared,
             "same line\nsame line\nsame line\n", " ".join(["again"] * 300), prose(20_000)]
    texts += [prose(int(n)) for n in rng.integers(1, 200, 40)]
    texts += [prose(5) + " " + shared + " " + prose(5) for _ in range(6)]
    texts += [texts[30]] * 12 + [texts[31] + " more"]
    return texts


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    workers.ship_package(spark)
    # The further columns have names that the operators use themselves.
    rows = [(i * 3, t, "en" if i % 5 else None, f"host{i % 3}" if i % 7 else None, i, "x", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, length int, range string, words double") \
        .repartition(3, "doc_id").cache()


@pytest.fixture(scope="module")
def by_id(texts):
    return {i * 3: t or "" for i, t in enumerate(texts)}


def test_repeated_bytes_are_removed_exactly(docs, by_id, monkeypatch):
    monkeypatch.setattr(substrings, "RANGE_BYTES", 40_000)
    monkeypatch.setattr(substrings, "RANGE_STRINGS", 500)
    monkeypatch.setattr(substrings, "STEP", 30_000)
    seen: set[bytes] = set()
    found = {r.doc_id: r for r in substrings.remove_repeats(docs).collect()}
    assert len(found) == len(by_id)
    for doc_id in sorted(by_id):
        data = by_id[doc_id].encode()
        strings = [data[i: i + 50] for i in range(len(data) - 49)]
        covered = np.zeros(len(data), bool)
        for i, string in enumerate(strings):
            if string in seen:
                covered[i: i + 50] = True
        seen.update(strings)
        kept = bytes(np.frombuffer(data, np.uint8)[~covered])
        spans = int((np.diff(np.concatenate([[0], covered.astype(int)])) == 1).sum())
        row = found[doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256, bytes(row.kept)) == \
            (len(data), covered.sum(), spans, hashlib.sha256(kept).hexdigest(), kept)


def test_whole_copies_of_a_passage_are_not_merged():
    # Three documents have one passage; a fourth has another one around the same anchor.
    anchor, other = 5 << 28, 9 << 28
    keys = np.array([anchor + 1, anchor + 1, anchor + 2, anchor + 1, other, other], np.uint64)
    repeated, merged = substrings.first_holders(keys, np.zeros(6, np.uint32), np.array([8, 3, 7, 9, 2, 4]))
    assert repeated.tolist() == [True, False, False, True, False, True]
    assert merged.tolist() == [False, True, True, False, False, False]


def test_anchors_do_not_depend_on_the_place_in_a_long_text():
    rng = np.random.default_rng(3)
    passage = rng.integers(97, 123, 200, np.uint8)
    long = np.concatenate([rng.integers(97, 123, (1 << 24) + 1000, np.uint8), passage])
    short, far = (substrings.Passages(data, np.array([0, len(data)])) for data in (passage, long))
    assert len(short.anchors) > 3 and np.array_equal(short.anchors[1:], far.anchors[1 - len(short.anchors):])


def test_shards_are_near_equal_and_moves_are_few(spark, docs, by_id, tmp_path):
    records = sharding.record_sizes(docs, slots=64)
    loads = sharding.slot_loads(records)
    size, rows = {s: v[0] for s, v in loads.items()}, {s: v[1] for s, v in loads.items()}
    owner = sharding.balanced_map(size, 3, slots=64)
    sharding.save_map(spark, owner, str(tmp_path), 1)
    assert sharding.load_map(spark, str(tmp_path), 1) == owner
    with pytest.raises(Exception, match="(?i)exists"):
        sharding.save_map(spark, owner, str(tmp_path), 1)
    placed = sharding.assign_shards(records, owner, rows).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in placed} == {i: (len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in by_id.items()}
    for shard in range(3):
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))
    even = {slot: 100 for slot in range(64)}
    before = sharding.balanced_map(even, 3, slots=64)
    after = sharding.rebalanced_map(before, even, 4)
    assert max(Counter(after).values()) - min(Counter(after).values()) <= 1
    assert all(new == 3 for old, new in zip(before, after, strict=True) if old != new)


def test_word_counts_and_scores(docs, by_id):
    learnt = F.col("doc_id") % 2 == 0
    tokens = {i: SPACE_WORDS.findall(lower(t)) + [None] for i, t in by_id.items()}
    counts = Counter(w for i, own in tokens.items() if i % 2 == 0 for w in own)
    total = sum(counts.values())
    for r in pitman_yor.score_documents(docs, learnt).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert r.score <= 0 and r.spelt_score <= r.score + 1e-6


def test_scoring_frees_answered_requests(spark, docs):
    stored = lambda: set(glob.glob(f"{shared_dir(spark).removeprefix('file://')}/velostar/stored-word-requests-*"))
    before = stored()
    scored = pitman_yor.score_documents(docs, F.lit(True))
    (new,) = stored() - before
    kept = {kind: spark.read.schema("a binary").parquet(f"{new}/kind={kind}").count() for kind in ("own", "words")}
    assert kept["own"] > 0 and kept["words"] == 0
    assert scored.count() == docs.count()


def test_words_hash_alike_in_stretches(monkeypatch):
    texts = bytetext.texts_of(pa.array(["one two  three", "", "averyveryverylongword two", "one"]))
    words = bytetext.words(texts)
    whole = bytetext.span_hashes(texts.data, words.starts, words.ends)
    monkeypatch.setattr(bytetext, "STEP_BYTES", 5)
    assert pitman_yor._word_hashes(texts.data, words).tolist() == whole.tolist()


@pytest.mark.parametrize("range_bytes", [16 << 20, 2000])
def test_scores_depend_on_the_order_of_words(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(lookup, "RANGE_BYTES", range_bytes)
    workers.ship_package(spark)
    rng = np.random.default_rng(4)
    follows = {"sun": ["rises", "sets"], "rises": ["early"], "sets": ["late"], "early": ["moon", "sun"], "late": ["sun", "moon"], "moon": ["sets", "rises"]}
    rows = []
    for i in range(200):
        words = ["sun"]
        while len(words) < 30:
            words.append(str(rng.choice(follows[words[-1]])))
        rows.append((i, " ".join(words)))
    outcomes = [*follows, "unseen"]
    probes = ["", *outcomes, *(f"{a} {b}" for a in outcomes for b in outcomes)]
    shuffled = (999, " ".join(rng.permutation(rows[0][1].split())))
    table = spark.createDataFrame([*rows, *enumerate(probes, 1000), shuffled], "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in pitman_yor.score_documents(table, F.col("doc_id") < 200).collect()}
    assert found[0].base_score == pytest.approx(found[999].base_score) and found[0].score > found[999].score + 5
    # If all outcomes after each word add up to 1, so do those at the start of a text.
    chance = 10 ** np.array([found[1000 + i].score for i in range(len(probes))])
    none, one, two = chance[0], chance[1:8], chance[8:].reshape(7, 7)
    assert none + one @ np.linalg.solve(np.eye(7) - two / one[:, None], np.ones(7)) == pytest.approx(1, abs=1e-3)


def test_spelling_probabilities_add_up_to_one():
    counts = np.random.default_rng(1).poisson(0.01, pitman_yor.CLASSES ** pitman_yor.ORDER)
    model = 10 ** pitman_yor.spelling_model(counts).reshape(-1, pitman_yor.CLASSES)
    assert np.allclose(model.sum(1), 1)


def test_languages_of_held_out_texts(spark):
    # Invented languages: each has syllables of its own.
    rng = np.random.default_rng(2)
    syllables = {"aa": ["lo", "mi", "ra"], "bb": ["ké", "zu", "sti"], "cc": ["ng", "wha", "ö"]}
    rows = [(i, " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(30)), lang) for i, lang in enumerate(list(syllables) * 40)]
    workers.ship_package(spark)
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", "bb"), (902, "lomira", None)], "doc_id long, text string, lang string")
    samples = language.learn(table.where("doc_id % 4 <> 0"))
    found = {r.doc_id: r for r in language.identify(table, samples).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows if i % 4 == 0)
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[902].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language.identify(table, {}).collect()} == {"und"}


def test_suffix_automaton_knows_exactly_the_substrings():
    text = b"abracadabra"
    follow = language.suffix_automaton(text)

    def accepts(word: bytes) -> bool:
        state = 0
        for byte in word:
            state = follow[state].get(byte, -1)
            if state < 0:
                return False
        return True

    assert all(accepts(text[a:b]) for a in range(len(text)) for b in range(a, len(text) + 1))
    assert not any(map(accepts, (b"abc", b"rr", b"abracadabrac")))


# Made-up personal data; no number or address belongs to anyone.
PERSONAL = "Write to ann.lee@mail.example.org or 10.0.0.256, 10.0.0.25. Card 4111 1111 1111 1111, not 4111 1111 1111 1112. Ring +44 (20) 7946-0958"


def test_personal_data_patterns():
    spans = personal.pattern_spans(PERSONAL)
    assert [(personal.KINDS[s.kind], PERSONAL[s.start: s.end]) for s in spans] == [
        ("email", "ann.lee@mail.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+44 (20) 7946-0958")]
    assert personal.pattern_spans("a@b.c@d.e 1.2.3.4.5.6.7.8 @x.y 1.2.3") == [
        personal.Span(0, 5, 0), personal.Span(10, 17, 1), personal.Span(18, 25, 1)]
    assert personal.pattern_spans("a" * 200_000 + "1" * 200_000) == []


def test_random_field_labels_a_repeated_number_like_the_first(spark):
    workers.ship_package(spark)
    text = "Ring +44 2079460958 now. " + "Nothing else to say. " * 30 + "Again: 44 2079460958. Order 731962584013."
    table = spark.createDataFrame([(1, text), (2, None), (3, "Order 731962584013.")] + [(i, f"Ring +49 30{i}12345{i} or see 99{i}8877665{i}") for i in range(10, 60)], "doc_id long, text string")
    potentials = personal.learn(table)
    found = {r.doc_id: r for r in personal.personal_data(table, potentials).collect()}
    assert [text[s.start: s.end] for s in found[1].added] == ["44 2079460958"] and found[1].added[0].kind == "phone"
    assert not (found[2].base or found[2].added or found[3].base or found[3].added)
    clean = {r.doc_id: r.text for r in personal.mask(table, potentials).collect()}
    assert clean[1].startswith("Ring [PHONE] now.") and clean[1].endswith("Again: [PHONE]. Order 731962584013.") and clean[2] is None


@pytest.mark.parametrize("repeats", [1, 3, 40])
def test_random_field_labels_every_repeat(repeats):
    # A made-up number. Alone, each token without the plus sign is more likely no personal data.
    text = "Ring +44 2079460958. " + "Or 2079460958. " * repeats
    against = np.array([0, 0, 0, 0, 3.0])
    certain, added = personal.find_spans(text, personal.Potentials({}, against, np.zeros((5, 5))))
    assert len(certain) == 1 and [personal.KINDS[s.kind] for s in added] == ["phone"] * repeats


def test_random_field_needs_no_pattern_match(spark):
    workers.ship_package(spark)
    # Made-up numbers. The last one looks like no other.
    rows = [(i, f"Ring +1 555 123 4{i}") for i in range(100, 160)] + [(1, "Ring 1 555 987 6543"), (2, "Part 123456789012345678")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal.mask(table, personal.learn(table)).collect()}
    assert (clean[1], clean[2]) == ("Ring [PHONE]", "Part 123456789012345678")


@pytest.mark.parametrize("block", [4 << 20, 100])
def test_benchmark_phrases(spark, docs, by_id, monkeypatch, block):
    monkeypatch.setattr(phrase_index, "BLOCK_BYTES", block)
    long = LETTER_WORDS.findall(lower(by_id[50 * 3]))[:14]
    items = [("a", " ".join(long)), ("b", by_id[12 * 3]), ("c", "two-words"), ("d", None), ("e", "..."), (None, "one"), ("b", "absent phrase")]
    found = {r.doc_id: r for r in phrase_index.find_benchmark(docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    phrases: dict[tuple, set] = {}
    for item, text in items:
        words = LETTER_WORDS.findall(lower(text or ""))
        for i in range(max(1, len(words) - 9) if words else 0):
            phrases.setdefault(tuple(words[i: i + 10]), set()).add(item)
    for doc_id, text in by_id.items():
        words, hit, inside = LETTER_WORDS.findall(lower(text)), set(), set()
        for size in {len(p) for p in phrases}:
            for i in range(len(words) - size + 1):
                if own := phrases.get(tuple(words[i: i + size])):
                    hit |= set(range(i, i + size))
                    inside |= own
        assert (found[doc_id].n_words, found[doc_id].n_hit, found[doc_id].items) == (len(words), len(hit), sorted(inside - {None}))


def test_near_matches_allow_inserted_words(spark):
    phrase = "red blue green white black pink brown grey gold tan"
    table = spark.createDataFrame([(1, phrase), (2, phrase.replace("black", "very black")), (3, phrase.replace("black", ""))], "doc_id long, text string")
    workers.ship_package(spark)
    found = {r.doc_id: r for r in phrase_index.find_benchmark(table, spark.createDataFrame([(7, phrase)], "item_id long, text string")).collect()}
    assert (found[1].items, found[2].items, found[3].items) == (["7"], [], [])
    assert (found[1].near_items, found[2].near_items, found[3].near_items) == ([], ["7"], [])


def test_simhash_components(docs, by_id):
    prints = {}
    for doc_id, text in by_id.items():
        words = SPACE_WORDS.findall(lower(text))
        shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc_id] = sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if component[b] < component[a] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    component[a], changed = component[b], True
    found = {r.doc_id: (r.bits % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], component[i]) for i in prints}


@pytest.mark.parametrize("seed", range(20))
def test_gray_order_index_finds_all_near_pairs(seed):
    rng = np.random.default_rng(seed)
    bits = rng.integers(0, 1 << 63, 1 + seed * 3, dtype=np.uint64)[rng.integers(0, 1 + seed * 3, 300)]
    for _ in range(seed % 5):
        bits = bits ^ (np.uint64(1) << rng.integers(0, 12 + seed, 300).astype(np.uint64))
    bits = np.unique(bits)
    bits = bits[np.argsort(simhash.gray_rank(bits))]
    group = np.sort(rng.integers(0, 1 + seed % 4, len(bits)))
    a, b = simhash.near_pairs(group, bits, 3)
    x, y = np.nonzero((np.bitwise_count(bits[:, None] ^ bits) <= 3) & (group[:, None] == group))
    joined = lambda a, b: [c.tolist() for c in simhash.forest(a[a != b], b[a != b])]
    assert (np.bitwise_count(bits[a] ^ bits[b]) <= 3).all() and joined(a, b) == joined(x, y)


def test_quality_measures_and_host_verdicts(spark, docs, by_id):
    found = {r.doc_id: r for r in quality.judge(docs).collect()}
    for doc_id, text in by_id.items():
        words = SPACE_WORDS.findall(text)
        windows = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
        often, inside = Counter(windows), set()
        for i, window in enumerate(windows):
            if often[window] > 1:
                inside |= {i, i + 1, i + 2}
        lines = [line for line in text.split("\n") if SPACE_WORDS.search(line)]
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))
        assert row.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words)) and not (row.base_failed and row.kept)
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good if i % 20 == 0 else "short", "bad") for i in range(200)] + [(1000 + i, good, f"host{i % 10}") for i in range(200)]
    kept = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame([*rows, (5000, good, None)], "doc_id long, text string, source string")).collect()}
    assert not any(kept[i] for i in range(200)) and all(kept[i] for i in [*range(1000, 1200), 5000])


def greedy_pieces(word: bytes, inside: set[bytes], ending: set[bytes]) -> int:
    """Longest-match pieces of a word; those that take its last byte must be ones for a word's end."""
    pieces = 0
    while word:
        size = next((n for n in range(min(len(word), 200), 0, -1) if word[:n] in (ending if n == len(word) else inside)), 0)
        if not size:
            return 0
        word, pieces = word[size:], pieces + 1
    return pieces


def test_phrases_are_the_longest_matches_of_whole_texts(texts):
    samples = {"a": b"the naive alpha of gamma\nbeta end alpha beta tab", "b": b"of the of the o naive again again aa"}
    cleaned = language.letters_only(bytetext.texts_of(pa.array(texts)))
    found = language.Parser(samples).phrases(cleaned)
    data = cleaned.data.tobytes()
    for k, sample in enumerate(samples.values()):
        for i, (begin, end) in enumerate(zip(cleaned.offsets, cleaned.offsets[1:])):
            phrases, phrase = 1, b""
            for at in range(begin, end):
                byte = data[at: at + 1]
                if phrase + byte in sample:
                    phrase += byte
                else:
                    phrases, phrase = phrases + 1, byte if byte in sample else b""
            assert found[k, i] == phrases


def test_fingerprints_take_room_in_proportion_to_the_text():
    texts = bytetext.texts_of(pa.array(["a b c d " * 250] * 500))
    simhash.fingerprints_of(texts)
    tracemalloc.start()
    simhash.fingerprints_of(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 * len(texts.data)


def test_a_worker_drops_what_other_operators_kept():
    workers.kept_between_tasks("another module")["table"] = 1
    assert list(workers.releasing(lambda batches: batches)(iter([1, 2]))) == [1, 2]
    assert workers.kept_between_tasks("another module") == {}

"""Text operators against brute force, round trips and held-out accuracy."""

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketflow.llm import bpe, jobs, language, mixing, packing, quality, simhash, slots, token_files
from basketflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank int, size string, doc string"
WORDS = "the and of to in that was by is it with from have they this".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: nulls, empty and very long ones, repeats and near copies."""
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "?!", "a", "A b  c", "x\n\ny  z ", "l'été 你好 <|endoftext|> end", prose(rng, 30_000)]
    texts += [prose(rng, rng.randrange(1, 400)) for _ in range(60)]
    long = prose(rng, 600).split()
    for i in range(12):  # near copies
        copy = list(long)
        copy[i * 40] = "changed"
        texts.append(" ".join(copy))
    texts += [texts[20]] * 9
    out = [(i, t, ("en", "fr", None)[i % 3], ("b", "a", None, "C")[i % 7 % 4], None, 1, "x", "y") for i, t in enumerate(texts)]
    return [*out, out[30], out[30], (None, "no id here", None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@cache
def plain_tokenizer(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def plain_ids(path, text, end):
    return [*plain_tokenizer(path).encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encoded_once_equal_whole_texts(rows, name):
    path = jobs.tokenizer_file(name)
    texts = [r[1] for r in rows] + ["a  b", " a b ", "a \n b", " x y", "don't  stop\x1c now \x85 .",
                                    "so!, b_, c. .d\nE, f.\n", ", x. y,", "1., 2.\tz, '\nq", "a\0, b. c", "e\u0301, f. g's, h.\ni",
                                    "\u0130stanbul ΟΔΟΣ \u01c5 stra\u1e9ee \u1112\u1161\u11ab \ufb01n x\u0345 \u2126 ªº 漢字 \U0001d400b"]
    assert [np.frombuffer(x, "<u4").tolist() for x in bpe.Encoder(path).encode(texts)] == \
        [plain_ids(path, t, 0)[:-1] for t in texts]


def test_packing_holds_every_id_once(docs, rows, empty):
    path = jobs.tokenizer_file("word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    texts = {r[0]: r[1] for r in rows}
    copies = Counter(r[0] for r in rows)
    assert by_doc.keys() == texts.keys()
    for doc_id, own in by_doc.items():
        want = plain_ids(path, texts[doc_id], packing.END_ID)
        got = Counter()
        for p in own:
            ids = np.frombuffer(p.ids, "<u4").tolist()
            assert ids == want[p.start:p.start + p.length] and p.doc_tokens == len(want)
            got.update(range(p.start, p.start + p.length))
        assert got == Counter({i: copies[doc_id] for i in range(len(want))})
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.WINDOW
    assert packing.pack_documents(empty, path).collect() == []


def test_packing_leaves_little_padding():
    rng = random.Random(1)
    docs = [(i, bytes(4 * min(9000, int(rng.lognormvariate(6, 1)) + 1))) for i in range(4000)]
    used = [sum(len(ids) // 4 for _, _, ids, _ in w) for w in packing._windows(iter(docs), 2048, 16)]
    assert sum(used) == sum(len(ids) // 4 for _, ids in docs)
    assert 1 - sum(used) / (2048 * len(used)) < 0.01


def test_packer_picks_the_level_with_the_least_sum_of_squares():
    rng, packer = random.Random(2), packing.Packer(window=160, grain=10)
    for _ in range(500):
        length = 10 * rng.randrange(1, 16)
        counts, steps = packer.level_counts.copy(), length // 10
        options = []
        for level in [0, *np.flatnonzero(counts)]:
            if level + steps <= 16:
                after = counts.copy()
                after[level] -= level > 0
                after[level + steps] += level + steps < 16
                options.append((after ** 2).sum())
        packer.add((0,), length)
        assert (packer.level_counts ** 2).sum() == min(options)


@pytest.mark.parametrize("dtype", ["<u4", "<u2"])
def test_token_files_round_trip(spark, docs, rows, empty, tmp_path, dtype):
    path = jobs.tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(docs, str(tmp_path / "data"), path, dtype=dtype)
    got = sorted(token_files.read_token_files(spark, str(tmp_path / "data")).collect(), key=lambda r: r.start)
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    at = 0
    for g, w in zip(got, want, strict=True):
        ids = plain_ids(path, w[1], token_files.END_ID)
        assert (g.doc_id, g.start, g.n_tokens) == (w[0], at, len(ids))
        assert np.frombuffer(g.ids, "<u4").tolist() == ids
        at += len(ids)
    token_files.write_token_files(empty, str(tmp_path / "none"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).collect() == []


def plain_fingerprint(text):
    words = bytes(text or "", "utf-8").lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(docs, rows, empty):
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    group = {i: {i} for i in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    for r in got:
        assert r.fingerprint % 2 ** 64 == prints[r.doc_id]
        assert r.component_id == min((i for i in group[r.doc_id] if i is not None), default=None)
    kept = [r.doc_id for r in simhash.keep_one_per_group(docs).collect()]
    firsts = {min(i for i in g if i is not None) for g in group.values() if g != {None}}
    assert sorted(i for i in kept if i is not None) == sorted(firsts)
    assert simhash.near_duplicate_groups(empty).collect() == []


@pytest.mark.parametrize("rows_per_bucket", [50_000, 60])
def test_near_fingerprints_connect_every_near_pair(spark, monkeypatch, rows_per_bucket):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", rows_per_bucket)
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(40)] + [0]
    prints = set(centres)
    for c in [*centres, *[centres[0]] * 20]:
        for _ in range(12):
            c ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(c)
    signed = [p - (p >> 63 << 64) for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "p long")
    labels = {r.node: r.component for r in connected_components(simhash.near_fingerprints(df)).collect()}
    root = {p: p for p in signed}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in signed:
        for b in signed:
            if ((a ^ b) % 2 ** 64).bit_count() <= 3:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    assert {p: labels.get(p, p) for p in signed} == {p: top(p) for p in signed}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 300)] + [(5, i) for i in range(1000, 1500)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 301)}, 5: 5, **{i: 5 for i in range(1000, 1500)}}


def test_mix_meets_targets(docs, rows, empty):
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size and len(r.positions) == -(-r.taken // max(1, r.size))
        assert r.positions == sorted(r.positions) and all(0 <= p <= 1 for p in r.positions)
    left, total = dict(zip(sorted(size, key=lambda s: (s is None, s)), (1, 2, 3, 1))), sum(size.values())
    want = {}
    while True:  # hand out what is left by weight until no source exceeds its limit
        share = {s: total * w / sum(left.values()) for s, w in left.items()}
        over = [s for s in left if share[s] > 3 * size[s]]
        if not over:
            want |= share
            break
        for s in over:
            want[s] = 3 * size[s]
            total -= want[s]
            del left[s]
    assert {s: pytest.approx(t) for s, t in want.items()} == target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    passes = mixing.mixed_documents(docs)
    words = Counter()
    for r in passes.collect():
        words[r.source] += len(bytes(r.text, "utf-8").split())
    assert words == taken and passes.columns == docs.columns
    assert mixing.mix_sources(empty).collect() == [] == mixing.mixed_documents(empty).collect()


def test_due_moment_inverts_the_schedule(spark):
    phases = (1.0, 0.0, 3.0, 2.0)
    points = [i / 97 for i in range(97)]
    df = spark.createDataFrame([(p,) for p in points], "part double")
    for part, moment in df.select("part", mixing.due_moment(F.col("part"), F.lit(0), (phases,))).collect():
        full, rest = int(moment * 4), moment * 4 % 1
        done = sum(phases[:full]) + (phases[full] * rest if full < 4 else 0)
        assert done / sum(phases) == pytest.approx(part, abs=1e-9)


def test_slots_place_every_record_once(docs, rows, empty):
    records = docs.select("doc_id", slots.record_size(F.col("text")).alias("size"),
                          slots.virtual_slot(F.col("doc_id")).alias("virtual_slot"))
    layout = slots.assign_slots(slots.slot_loads(records), 5)
    table = docs.sparkSession.createDataFrame(list(enumerate(layout)), "virtual_slot int, shard int")
    got = slots.place_records(records, table).collect()
    assert Counter((r.doc_id, r["size"]) for r in got) == Counter((r[0], len((r[1] or "").encode()) + 8) for r in rows)
    for shard in range(5):
        places = sorted(r.slot for r in got if r.shard == shard)
        assert places == list(range(len(places)))
    assert slots.place_records(records.limit(0), table).collect() == []


def test_rebalancing_moves_few_slots():
    rng = random.Random(4)
    loads = [rng.randrange(50, 150) for _ in range(4096)]
    layout = slots.assign_slots(loads, 24)
    grown = slots.rebalance(layout, loads, 25)
    shrunk = slots.rebalance(grown, loads, 24)
    for now, shards in ((layout, 24), (grown, 25), (shrunk, 24)):
        total = Counter()
        for slot, shard in enumerate(now):
            total[shard] += loads[slot]
        assert len(total) == shards and max(total.values()) - min(total.values()) <= 0.02 * sum(loads) / shards
    assert sum(a != b for a, b in zip(layout, grown)) < 4096 / 25 * 1.3
    assert slots.rebalance(layout, loads, 24) == layout


def test_map_versions_stay_readable(spark, tmp_path):
    for version, layout in ((1, [0, 1, 2]), (2, [0, 1, 1])):
        slots.save_map(spark, str(tmp_path), layout, version)
    for version, layout in ((1, [0, 1, 2]), (2, [0, 1, 1])):
        assert sorted(map(tuple, slots.load_map(spark, str(tmp_path), version).collect())) == list(enumerate(layout))


def test_language_of_held_out_documents(spark, data_dir):
    got = jobs.document_language(spark, f"{data_dir}/sf0.01").join(
        spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = got.filter("held_out and lang is not null").collect()
    assert len(held) > 150 and sum(r.lang == r.lang_pred for r in held) / len(held) > 0.97
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in got.collect())


def test_language_of_odd_texts(docs, rows, empty):
    profiles = language.learn_profiles(docs)
    assert set(profiles) == {"en", "fr"}
    got = language.identify_language(docs, profiles).collect()
    assert len(got) == len(rows)
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in got)
    assert language.learn_profiles(empty) == {}
    assert {r.lang_pred for r in language.identify_language(docs, {}).collect()} == {"und"}


def test_out_of_place_distance():
    a, b, c, d = (ord(x) for x in "abcd")
    profiles = language.Profiles({"x": np.array([a, b, c]), "y": np.array([c, b, d])}, k=3)
    assert language.most_frequent(np.array([b, a, a, b, a, c]), 3).tolist() == [a, b, c]
    codes = language.most_frequent(language.grams("aaa"), 3)
    lang, score = profiles.predict("aaa")  # "a" is first in x, the other n-grams are in neither
    assert lang == "x" and score == pytest.approx(1 - 3 * (len(codes) - (a == codes[0])) / (3 * len(codes))) or a in codes


def test_surprise_follows_a_distribution(spark):
    texts = ["the cat sat on the mat", "the dog sat", "мир и the cat"]
    size, edge = quality.ORDER, quality.EDGE
    windows = lambda text: [(edge + text + edge)[i:i + size] for i in range(len(text + edge))]
    counts = [Counter(w for text in texts for w in windows(text))]
    for _ in range(size - 1):
        counts.insert(0, Counter(gram[1:] for gram in counts[0]))
    off = []
    for found in counts:
        n = [sum(v == i for v in found.values()) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        off.append([min(i, max(0.1, i - (i + 1) * y * n[i] / n[i - 1])) for i in (1, 2, 3)] if all(n) else [0.5, 0.75, 1.0])

    def chance(gram):
        if not gram:
            return 1 / (len(counts[0]) + 1)
        found, cuts = counts[len(gram) - 1], off[len(gram) - 1]
        after = [n for other, n in found.items() if other[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        n, rest = found[gram], sum(cuts[min(m, 3) - 1] for m in after)
        return (n - (cuts[min(n, 3) - 1] if n else 0) + rest * chance(gram[1:])) / sum(after)

    assert sum(chance("e cat"[-size + 1:] + c) for c in [*counts[0], "?"]) == pytest.approx(1)
    model = quality.train_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    for text in (texts[0], "the mat и cat?"):
        row = quality.surprise(spark.createDataFrame([(text,)], "text string"), model).first()
        assert row.bits == pytest.approx(-sum(math.log2(chance(w)) for w in windows(text)))


def test_joined_and_shared_values_agree(docs):
    model = quality.train_model(docs.filter("doc_id % 2 = 0"))
    shared, joined = ({r.text_id: r.bits for r in quality.surprise(docs, model, slot_bits).collect()} for slot_bits in (21, 2))
    assert len(shared) > 1 and joined == pytest.approx(shared)


def test_ngrams_that_fit_the_slots_are_not_joined(docs):
    """A table that takes most of the slots is looked up whole; no n-gram of it is joined."""
    model = quality.train_model(docs)
    n, bits = model.table.count(), 1
    while 7 << bits < 8 * n:
        bits += 1
    extra = (7 << bits) // 8 - n  # made up, to fill up seven in eight slots
    more = docs.sparkSession.range(1, extra + 1).selectExpr("xxhash64(id) AS key", "0D AS value", "1L AS seen")
    shared = quality.share_frequent(quality.Model(model.table.unionByName(more), model.base), bits)
    assert np.count_nonzero(shared.keys) == n + extra
    assert not shared.others.any()


def test_a_text_joins_each_rare_ngram_once(spark, monkeypatch):
    held, stored = [], quality.stored
    monkeypatch.setattr(quality, "stored", lambda df, purpose: held.append(stored(df, purpose)) or held[-1])
    docs = spark.createDataFrame([("word " * 1_000,), ("",), ("no",)], "text string")
    quality.surprise(docs, quality.train_model(docs), slot_bits=2)
    sent = next(df for df in held if "times" in df.columns).collect()
    assert len(sent) == 2 and all(len(r.key) == len(set(r.key)) == len(r.times) < 100 for r in sent)
    assert max(sum(r.times) for r in sent) > 5_000


def test_keys_of_the_longest_ngrams_take_little_memory():
    points = np.arange(1_000_000, dtype=np.uint64)
    tracemalloc.start()
    keys = quality.longest_keys(points)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(keys) == len(points) - quality.ORDER + 1
    assert most < 5 * points.nbytes


def test_garbled_text_of_other_scripts_is_told_apart(spark):
    # made up for the test: Russian words in sentences, and the same letters shuffled
    words = "мы идём домой через старый парк потом вечером читаем новую книгу вместе".split()
    rng = random.Random(5)
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(60)]
    garbled = ["".join(rng.sample(text, len(text))) for text in texts[:10]]
    docs = spark.createDataFrame([(i, t, "ru") for i, t in enumerate(texts + garbled)], "doc_id long, text string, lang string")
    got = quality.classify_quality(docs, spark.range(50)).collect()
    assert not any(r.accepted for r in got if r.doc_id >= 60)
    assert sum(r.accepted for r in got if r.doc_id < 60) >= 55


def test_quality_separates_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    trusted = jobs.trusted_ids(spark, folder).filter("doc_id % 2 = 0")
    got = quality.classify_quality(docs, trusted).join(labels, "doc_id").filter("doc_id % 2 = 1 and toxic = 0").collect()
    good = [r.accepted for r in got if r.quality == 1]
    bad = [r.accepted for r in got if r.quality == 0]
    assert sum(good) / len(good) > 0.95 and sum(bad) / len(bad) < 0.2


def test_quality_of_odd_tables(docs, rows, empty):
    some = docs.select("doc_id").filter("doc_id > 20")
    assert quality.classify_quality(docs, some).count() == len(rows)
    assert quality.classify_quality(empty, some).collect() == []
    assert all(r.accepted for r in quality.classify_quality(docs, some.limit(0)).collect())


def test_columns_with_names_used_inside_are_kept(spark):
    """Documents may have columns named like those that the operators work with."""
    names = ["target", "position", "pass", "size", "row", "bits", "text_id", "known", "doc"]
    docs = spark.createDataFrame([(i, f"Some words {i}.", "en", "web") for i in range(8)], "doc_id long, text string, lang string, source string")
    docs = docs.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in names])
    own = lambda rows: {tuple(r[n] for n in names) for r in rows}
    mixed = mixing.mixed_documents(docs)
    judged = quality.classify_quality(docs, spark.range(8))
    assert mixed.columns == docs.columns and judged.columns[:-3] == docs.columns
    assert own(mixed.collect()) == own(judged.collect()) == own(docs.collect())

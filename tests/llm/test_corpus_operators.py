"""The corpus operators against plain Python, on small made-up texts with odd rows among them."""

import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatpulse.llm import mixing, near_duplicates, phrase_index, pieces, quality, queries, repeated_phrases, sharding, toxicity, vector_search
from chatpulse.llm.components import components
from chatpulse.llm.repeated_phrases import without_repeats
from chatpulse.llm.store import stored
from chatpulse.llm.token_counts import token_counts
from chatpulse.llm.token_files import dictionary_sample, read_digests, read_documents, write_token_files

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, source string, shard string, shingle int"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_rows():
    """Random sentences, near and exact copies, shared passages, and rows with nulls, no words, or repeated ids."""
    rng = random.Random(5)
    vocabulary = [a + b for a in ("mo", "Ka", "ré", "tu", "zi") for b in ("la", "NO", "pi.", "dé", "su", "x")]
    sentence = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, texts = sentence(40), []
    for i in range(60):
        words = sentence(rng.randrange(1, 120))
        texts.append(words + passage if i % 7 == 0 else words)
    for i in range(40):
        copy = list(texts[i % 9 + 20] if i % 2 else texts[21] * 2)
        copy[rng.randrange(len(copy))] = "other"
        texts.append(copy)
    texts += [texts[3], texts[3], ["same"] * 60, ["same"] * 45]
    rows = [(i, rng.choice([" ", "\n", "\t "]).join(words), "abc"[i % 3]) for i, words in enumerate(texts)]
    rows += [(200, "", "a"), (201, None, None), (None, " ".join(passage), "b"), (None, None, None), (5, rows[5][1], "b"),
             (5, "a different text under an id that is taken", None), (202, " \n\t", "c"), (203, "long " * 30_000, "a")]
    return [(*row, "clash", 1) for row in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def same(df, expected):
    assert sorted(map(repr, map(tuple, df.collect()))) == sorted(map(repr, expected))


def test_near_duplicates(docs, rows, empty):
    sets = []
    for _, text, *_ in rows:
        words = SPACED.findall(lowered(text))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group[root(i)] = root(j)
    members = {}
    for i, row in enumerate(rows):
        members.setdefault(root(i), []).append(row[0])
    smallest = {r: min((i for i in ids if i is not None), default=None) for r, ids in members.items()}
    same(near_duplicates.near_duplicates(docs), [(r[0], len(s), smallest[root(i)]) for i, (r, s) in enumerate(zip(rows, sets))])
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_texts_just_similar_enough_are_grouped(spark, monkeypatch):
    """Three quarters link, one shingle less doesn't; the shingles of texts without a similar one mostly stay where they are."""
    word, texts = (f"w{i}" for i in range(1_000_000)), []
    for differing in range(1, 41):
        for shared in (6 * differing, 6 * differing - 1):
            start = [next(word) for _ in range(shared + 4)]
            texts += [" ".join(start + [next(word) for _ in range(differing)]) for _ in range(2)]
    lonely = [" ".join(next(word) for _ in range(504)) for _ in range(200)]
    made, plain = [], near_duplicates.map_arrow
    monkeypatch.setattr(near_duplicates, "map_arrow", lambda *args: made.append(plain(*args)) or made[-1])
    docs = spark.createDataFrame(list(enumerate(texts + lonely)), "doc_id long, text string").repartition(3).cache()
    found = dict(near_duplicates.near_duplicates(docs).select("doc_id", "component_id").collect())
    assert found == {i: i - 1 if i < len(texts) and i % 4 == 1 else i for i in range(len(texts + lonely))}
    assert sum(df.count() for df in made if "shingle" in df.columns) < 500 * len(lonely)


@pytest.mark.parametrize("most", [1_000_000, 40])
def test_repeats_are_removed(docs, rows, empty, most, monkeypatch):
    """Also in many passes, and without bringing a table to the driver."""
    monkeypatch.setattr(repeated_phrases, "SHARD_ANCHORS", most)
    monkeypatch.setattr(repeated_phrases, "SHARD_PHRASES", most)
    monkeypatch.delattr(type(docs), "toArrow")
    split, first = [SPACED.findall(r[1] or "") for r in rows], {}
    for row, words in zip(rows, split):
        for i in range(len(words) - 12 if row[0] is not None else 0):
            key = tuple(words[i:i + 13])
            first[key] = min(first.get(key, row[0]), row[0])
    expected = []
    for row, words in zip(rows, split):
        gone = {k for i in range(len(words) - 12 if row[0] is not None else 0)
                if first[tuple(words[i:i + 13])] < row[0] for k in range(i, i + 13)}
        expected.append((row[0], len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    same(without_repeats(docs), expected)
    assert without_repeats(empty).count() == 0


def test_texts_are_read_three_times_however_much_recurs(docs, monkeypatch):
    reads, read = [], repeated_phrases.map_arrow
    monkeypatch.setattr(repeated_phrases, "map_arrow", lambda *args: reads.append(1) or read(*args))
    monkeypatch.setattr(repeated_phrases, "SHARD_ANCHORS", 40)
    monkeypatch.setattr(repeated_phrases, "SHARD_PHRASES", 40)
    assert without_repeats(docs).where("n_removed > 0").count() > 9 and len(reads) == 3


@pytest.mark.parametrize("slop", [0, 1])
def test_phrases_are_found(spark, docs, rows, slop):
    items = [("p", rows[0][1]), ("short", "moLa KaNO"), ("absent", "never seen before"), ("none", " ."), ("null", None), (None, rows[1][1])]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    phrases = []
    for name, text in items:
        words = word.findall(lowered(text))
        n = min(10, len(words))
        phrases += [(name, words[i:i + n]) for i in range(len(words) - n + 1) if n]
    found = phrase_index.contamination(docs, spark.createDataFrame(items, "item_id string, text string"), slop=slop)
    expected = []
    for doc_id, text, *_ in rows:
        words = word.findall(lowered(text))
        hit, names = set(), set()
        for name, phrase in phrases:
            for i in range(len(words) - len(phrase) + 1):
                if words[i:i + len(phrase)] == phrase:
                    hit |= set(range(i, i + len(phrase)))
                    names.add(name)
        expected.append((doc_id, len(words), len(hit), sorted(names - {None})))
    if slop == 0:
        same(found, expected)
    else:
        assert sum(r.n_hit for r in found.collect()) >= sum(e[2] for e in expected)


def test_stored_tables_get_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    texts = spark.range(0, 200, 1, 1).selectExpr("repeat(cast(id % 10 as string), 100000) as text")
    found = [r.size for r in stored(texts.mapInArrow(sizes, "size long"), "sizes").collect()]
    assert sum(found) >= 20_000_000 and max(found) < 5_000_000
    assert spark.conf.get(setting) == before


def phrases_of_items(docs):
    return phrase_index.phrases_of(docs, id_col="doc_id")


@pytest.mark.parametrize("module, run", [
    (phrase_index, lambda docs: phrase_index.index_documents(docs)),
    (phrase_index, phrases_of_items),
    (quality, lambda docs: quality.quality_scores(docs, docs, F.lit(1), F.lit(1)))])
def test_large_batches_take_little_memory(docs, module, run, monkeypatch):
    """Eight megabytes of made-up words at once, as Spark may hand them to a worker."""
    class Handed(Exception):
        pass

    def hand(rows, function, schema):
        raise Handed(function)

    monkeypatch.setattr(module, "map_arrow", hand)
    with pytest.raises(Handed) as handed:
        run(docs)
    texts = [" ".join(f"{(i * j) % 9973}" for j in range(1000)) for i in range(1700)]
    ids = pa.array(range(len(texts))).cast(pa.string() if run is phrases_of_items else pa.int64())
    batch = pa.table({"id": ids, "text": texts, **{c: range(len(texts)) for c in ("row_key", "host", "path")}}).to_batches()[0]
    tracemalloc.start()
    try:
        rows = sum(out.num_rows for out in handed.value.args[0](iter([batch])))
        assert rows and tracemalloc.get_traced_memory()[1] < 80e6
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_equals_the_tokenizer(name):
    from tokenizers import Tokenizer

    path, rng = pieces.tokenizer_path(name), random.Random(2)
    parts = ["a", "b.", " ", "  ", "\n", "\n\n", "\t", "é", "..", ",", "'s", "don't", "<|endoftext|>", " <|endoftext|> ", "12", "٣",
             " ", " ", "\x1c", "́", "\r\n", "日本", "😀", "x.y", "_"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)] + [None, ""]
    encoder = pieces.PieceEncoder(pieces.Tokenizing(path))
    ids, first = encoder.encode(pa.array(texts))
    expected = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == [e.ids for e in expected]


def test_token_counts_and_files(spark, docs, rows, tmp_path, empty):
    from tokenizers import Tokenizer

    path = pieces.tokenizer_path("word_bpe_49k.json")
    encode = lambda text: Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids
    ids = {text: encode(text) for text in {r[1] for r in rows}}
    same(token_counts(docs, path), [(r[0], len((r[1] or "").encode()), len(ids[r[1]])) for r in rows])
    write_token_files(docs, str(tmp_path / "files"), path, end_id=1)
    read = sorted(map(tuple, read_digests(spark, str(tmp_path / "files")).collect()), key=lambda r: r[1])
    assert [r[0] for r in read] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert [r[1] for r in read] == [sum(x[2] for x in read[:i]) for i in range(len(read))]
    digest = lambda text: zlib.crc32(np.array([*ids[text], 1], dtype="<u4").tobytes())
    assert Counter((r[0], r[3]) for r in read) == Counter((r[0], digest(r[1])) for r in rows)
    one = read_documents(spark, str(tmp_path / "files"), [7]).collect()
    assert [r.ids for r in one] == [[*ids[rows[7][1]], 1]]
    write_token_files(empty, str(tmp_path / "none"), path, end_id=1)
    assert read_digests(spark, str(tmp_path / "none")).count() == 0


def test_dictionary_sample_covers_a_sorted_table(spark):
    texts = spark.range(3000).selectExpr("id", "concat(repeat('a', 20000), repeat(if(id < 1500, 'b', 'c'), 20000)) AS text")
    pieces = [r.piece for r in dictionary_sample(texts).collect()]
    assert len(pieces) == 1000 and {len(p) for p in pieces} == {16_000}
    assert min(sum(letter in p for p in pieces) for letter in "abc") > 300


def test_vector_search(spark):
    rng = random.Random(3)
    vectors = [(i, [float(rng.randrange(-3, 4)) for _ in range(5)]) for i in range(90)]
    vectors += [(90, None), (91, [1.0, None, 0.0, 0.0, 0.0]), (92, [float("nan")] * 5), (93, [float("inf")] * 5), (None, [1.0] * 5),
                (94, [2.0]), (95, []), (7, [3.0] * 5)]
    weights = vector_search.whole_weights(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"), 2)
    usable = [(i, [2 * x for x in v]) for i, v in vectors if i is not None and i not in (90, 91, 92, 93)]
    expected = []
    for i, v in usable:
        if i % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in usable if j != i)[:6]
            expected += [(i, k, j, int(-s)) for k, (s, j) in enumerate(scored, 1)]
    same(vector_search.top_k(weights, weights.where("id % 10 = 0"), 6), expected)
    assert vector_search.top_k(weights.limit(0), weights, 6).count() == 0


def test_mix_meets_its_targets(docs, rows, empty):
    sizes = dict(mixing.source_sizes(docs))
    counted = Counter()
    for row in rows:
        counted[row[2]] += len(SPACED.findall(row[1] or ""))
    assert sizes == counted
    targets = {s: n * f for (s, n), f in zip(sizes.items(), (1.7, 0.4, 2.0, 0.0))}
    pieces_ = mixing.mix(docs, sizes, targets, shards=5).collect()
    taken, covered = Counter(), Counter()
    for p in pieces_:
        taken[p.source] += p.mix_words
        covered[p.source, p.mix_begin, p.mix_size] += p.mix_words
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    assert all(words <= 2 * size for (_, _, size), words in covered.items())
    assert pieces_ and sorted(pieces_) == sorted(mixing.mix(docs, sizes, targets, shards=5).collect())
    assert mixing.mix(empty, {}, {}).count() == 0
    again = mixing.mix(mixing.mix(docs.withColumn("words", F.lit("kept")), sizes, targets), sizes, targets)
    assert {r.words for r in again.collect()} == {"kept"}


def test_mix_by_shard(spark, docs, rows, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.source_mix(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((r[0], len(SPACED.findall(r[1] or ""))) for r in rows)
    assert all(sum(r.taken_by_shard) == r.taken <= 2 * r.size for r in found)
    by_shard = np.sum([r.taken_by_shard for r in found], axis=0)
    assert len(by_shard) == 8 and max(by_shard) - min(by_shard) <= 5 * mixing.BLOCK_WORDS
    assert abs(by_shard.sum() - 1.5 * sum(r.size for r in found)) <= 4


def test_shares_and_quotas():
    assert mixing.share_out([10, 100, 0], [5, 1, 1], 60) == [20, 40, 0]
    quotas = np.array([700, 41, 0, 3])
    leaves = [mixing.shard_quotas(quotas, 7, shard, seed=4) for shard in range(7)]
    assert (sum(n for n, _ in leaves) == quotas).all()
    assert (np.cumsum([n for n, _ in leaves], axis=0)[:-1] == [begin for _, begin in leaves[1:]]).all()
    assert max(n.sum() for n, _ in leaves) - min(n.sum() for n, _ in leaves) <= 3
    for size in (1, 2, 3, 1000):
        assert sorted(mixing.permuted(np.arange(size), size, 9)) == list(range(size))


def test_shards_hold_every_row_once(docs, rows, empty):
    sharded = sharding.shuffled_shards(docs, 4, bucket_bytes=2000)
    got = sharded.collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r[0], r[1]) for r in rows)
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(4)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffled_shards(empty, 4).count() == 0
    again = sharding.shuffled_shards(docs.repartition(7), 4, bucket_bytes=2000).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))
    other = sharding.shuffled_shards(docs, 4, seed=1, bucket_bytes=2000).collect()
    assert sorted(map(repr, other)) != sorted(map(repr, got))


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (3, 4)]
    found = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}


def made_up_labels():
    """Plain sentences, and noisy or insulting ones; every word is made up or harmless here."""
    rng = random.Random(8)
    rows = []
    for i in range(400):
        words = [rng.choice("the of and to in is that with".split()) + rng.choice(["", "la", "mo", "ri", "ta"]) for _ in range(60)]
        noisy, rude = i % 5 == 0, i % 4 == 1
        if noisy:
            words = [w + rng.choice(["%%%", "&&&", "$$$"]) for w in words]
        if rude:
            words[rng.randrange(60)] = rng.choice(["grumblo", "grumbla", "snarfix"])
        rows.append((i, " ".join(words), "ab"[i % 2], None if i % 3 else "p", int(not noisy), int(rude)))
    return rows


def test_classifiers_on_held_out_rows(spark):
    rows = made_up_labels()
    labelled = spark.createDataFrame(rows, "doc_id long, text string, host string, path string, quality int, toxic int")
    known, truth = labelled.where("doc_id < 300"), {r[0]: r for r in rows}
    docs = labelled.select("doc_id", "text", "host", "path").union(spark.createDataFrame([(900, None, None, None)], "a long, b string, c string, d string"))
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, known, docs.host, docs.path).collect()}
    assert len(scores) == 401 and all((scores[i] >= 0.5) == truth[i][4] for i in range(300, 400))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, known)).collect()}
    assert len(scores) == 401 and sum((scores[i] >= 0.5) == truth[i][5] for i in range(300, 400)) >= 97
    unlabelled = quality.quality_scores(docs, known.limit(0), docs.host, docs.path)
    assert {r.score for r in unlabelled.collect()} == {0.5}
    assert toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, known.limit(0))).count() == 401


def test_toxicity_learns_from_long_documents(spark):
    rows = [(r[0], f"{r[1]} " * 55, r[5]) for r in made_up_labels()[:200]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, docs.where("doc_id < 150"))).collect()}
    assert sum((scores[i] >= 0.5) == rows[i][2] for i in range(150, 200)) >= 48

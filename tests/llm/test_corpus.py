"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from immolake.llm import (
    curve_packing,
    nodes,
    paragraph_dedup,
    piece_sampling,
    repeated_strings,
    similarity_join,
    threshold_topk,
    token_files,
    toxicity_grammar,
    url_templates,
)
from immolake.llm.components import components
from immolake.llm.digest_index import DigestIndex
from immolake.llm.encoding import WordEncoder
from immolake.llm.suffix_arrays import common_prefixes, suffix_array, words_at
from immolake.llm.texts import chosen, split_by, stored

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = "river stone maple cloud amber violet copper meadow harbor lantern Éclair naïve über día".split()


def prose(rng: random.Random, words: int) -> str:
    """Made-up text of random words."""
    return " ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages, NULL, empty, blank and very long texts, repeated rows."""
    rng = random.Random(5)
    base, passage = prose(rng, 120), prose(rng, 90)
    near = base.split()
    near[40] = "changed"
    texts = [prose(rng, rng.randrange(1, 200)) for _ in range(30)]
    texts += [base, base, base, " ".join(near), f"{prose(rng, 30)} {passage} {prose(rng, 30)}", f"{prose(rng, 9)}\n{passage}\n{prose(rng, 50)}"]
    texts += [None, "", "   ", "a", "Ab  c\n\n d \t e ", "x" * 3000, "ab" * 900, prose(rng, 9000), "€▁ ́é 😀\x00|"]
    found = [(i, text, "en") for i, text in enumerate(texts)]
    return [*found, found[3], found[3], (None, prose(rng, 60), None), (7, base, "en")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows, with a column that operators also use for themselves."""
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("n_bytes", F.lit("other"))


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < -5")


def _covered(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Bytes in strings that start more than once, by counting every string."""
    counts: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            counts[t[i : i + length]] = counts.get(t[i : i + length], 0) + 1
    out = []
    for t in texts:
        mark = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                mark[i : i + length] = True
        out.append(mark)
    return out


def test_suffix_array_and_prefixes_match_sorting():
    rng = random.Random(1)
    text = bytes(rng.choice(b"ab") for _ in range(700)) + b"a" * 100
    words = words_at(np.frombuffer(text, np.uint8))
    order = suffix_array(words, 1024)
    assert [text[i:] for i in order] == sorted(text[i:] for i in range(len(text)))
    shared = common_prefixes(words, order, np.array([len(text)]))
    expected = [0] + [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])]
    assert list(shared) == expected


@pytest.mark.parametrize("length", [64, 400])
def test_repeated_strings_match_counting(docs, rows, length):
    texts = [(r[1] or "").encode() for r in rows]
    expected = []
    for row, text, mark in zip(rows, texts, _covered(texts, length)):
        kept = bytes(np.frombuffer(text, np.uint8)[~mark])
        spans = int((np.diff(mark.astype(int), prepend=0) == 1).sum())
        expected.append((row[0], row[2], len(text), int(mark.sum()), spans, hashlib.sha256(kept).hexdigest()))
    got = repeated_strings.remove_repeats(docs, length)
    columns = ["doc_id", "lang", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert sorted(map(str, map(tuple, got.select(*columns).collect()))) == sorted(map(str, expected))


def test_digests_travel_once_per_shard(spark, monkeypatch, tmp_path):
    rng = random.Random(11)
    passage, merge, folder = prose(rng, 80), repeated_strings._merge, str(tmp_path)

    def noted(table: pa.Table) -> pa.Table:
        shards = table.column("shard").to_pylist()
        with open(f"{folder}/{os.urandom(8).hex()}", "w") as file:
            file.write(f"{len(shards)} {len(set(shards))}")
        return merge(table)

    monkeypatch.setattr(repeated_strings, "_merge", noted)
    monkeypatch.setattr(repeated_strings, "SHARD_BYTES", 1 << 16)
    texts = [(i, f"{prose(rng, 40)} {passage} {prose(rng, 40)}") for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(6)
    assert repeated_strings.remove_repeats(docs).where("n_removed >= 400").count() == 200
    groups = [tuple(map(int, p.read_text().split())) for p in tmp_path.iterdir()]
    assert max(shards for _, shards in groups) > 1
    assert all(entries == shards for entries, shards in groups)


def test_long_texts_are_searched_in_small_steps(spark, monkeypatch, tmp_path):
    rng, anchors, folder = random.Random(12), repeated_strings._Anchors, str(tmp_path)

    def noted(texts: pa.Array, length: int):
        with open(f"{folder}/{os.urandom(8).hex()}", "w") as file:
            file.write(str(sum(len(t.as_py()) for t in texts)))
        return anchors(texts, length)

    monkeypatch.setattr(repeated_strings, "_Anchors", noted)
    passage = rng.randbytes(300).hex()
    texts = [(i, rng.randbytes(50_000).hex() + passage) for i in range(30)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    assert repeated_strings.remove_repeats(docs).where("n_removed >= 600").count() == 30
    # Arrays beside the text take many times its size.
    assert max(int(p.read_text()) for p in tmp_path.iterdir()) <= 1 << 20


def test_pipeline_cuts_shared_passages_but_no_license_lines(spark):
    rng = random.Random(9)
    # Made-up passage of 51 short words, well under 400 bytes.
    passage = " ".join(rng.choice(["stone", "maple", "in", "the", "amber", "of", "cloud"]) for _ in range(51))
    license_line = "This work is licensed under the GNU General Public License, version 3."
    texts = [f"{prose(rng, 60)}\n{passage}\n{prose(rng, 60)}\n{license_line}" for _ in range(2)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id bigint, text string, n_chars bigint")
    got = [r.text for r in corpus_pipeline.cut_repeated_strings(spark, docs, "").collect()]
    assert len(got) == 2 and len(passage) < 400
    assert all(passage not in text and license_line in text for text in got)


def test_components_match_union_find(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)] + [(5, 5)]
    root = {x: x for pair in links for x in pair}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    got = components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {r.node: r.component for r in got.collect()} == {x: find(x) for x in root if find(x) != x}


def _sets(text: str | None, size: int) -> set:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(spark, docs, rows, size):
    by_id: dict[int, list[set]] = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            by_id.setdefault(doc_id, []).append(_sets(text, size))
    group = {i: i for i in by_id}
    for _ in by_id:
        for a in by_id:
            for b in by_id:
                if any(x and 100 * len(x & y) >= 80 * len(x | y) for x in by_id[a] for y in by_id[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = similarity_join.near_duplicates(docs, size).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == group
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_rows_are_told_apart_before_a_join(spark):
    ids = "cast(if(id % 7 = 0, null, id * 977) as bigint) as doc_id"
    docs, wanted = spark.range(5000).selectExpr(ids, "id"), spark.range(0, 5000, 50).selectExpr(ids)
    doubtful, others = split_by(docs, wanted, "doc_id")
    expected = {i for i in range(0, 5000, 50) if i % 7}
    assert {r.id for r in chosen(docs, wanted, "doc_id").collect()} == expected
    assert expected <= {r.id for r in doubtful.collect()} and doubtful.count() + others.count() == 5000
    assert doubtful.where("doc_id is not null").count() < 2 * len(expected)


def test_members_of_nodes_move_once(spark, monkeypatch):
    plans = {}

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(nodes, "stored", noted)
    members = spark.range(60).selectExpr("id % 25 as node", "id", "10L as n", "0L as bits", "if(id = 52, 2L, 1L) as copies")
    pairs, large = nodes.node_pairs(members.union(members.selectExpr("99L", "id", "n", "bits", "copies")), 80)
    small = {(a, b) for a in range(60) for b in range(a + 1, 60) if a % 25 == b % 25}
    star = {(min(i, 52), max(i, 52)) for i in range(60) if i != 52}
    assert {tuple(r) for r in pairs.collect()} == small | star and large.count() == 60
    assert plans["nodes"].count("Exchange hashpartitioning") == 1


def test_large_group_of_near_copies_is_one_component(spark):
    rng = random.Random(3)
    base = prose(rng, 100).split()
    texts = [" ".join("new%d" % rng.randrange(10**6) if i == at else w for i, w in enumerate(base)) for at in range(60)]
    got = similarity_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_lines_move_once_and_unique_near_copies_are_found(spark, monkeypatch):
    rng, plans = random.Random(13), {}

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(nodes, "stored", noted)
    # Made-up lines: changed words keep every passage of 32 words different, so only similarity ties the two lines.
    line = prose(rng, 300).split()
    near = [w if i % 30 else "changed" for i, w in enumerate(line)]
    texts = [(i, prose(rng, 80)) for i in range(20)] + [(30, " ".join(line)), (31, "Title\n" + " ".join(near))]
    got = paragraph_dedup.remove_repeated_paragraphs(spark.createDataFrame(texts, "doc_id bigint, text string"), percent=60)
    assert {r.doc_id: r.text for r in got.collect()} == dict(texts) | {31: "Title\n"}
    assert plans["nodes"].count("Exchange hashpartitioning") == 1


def test_repeated_paragraphs_lose_later_copies(spark):
    rng = random.Random(4)
    passage, line = prose(rng, 51), prose(rng, 60)
    # The short line stands in two texts and stays in both.
    short = prose(rng, 12)
    texts = [f"{prose(rng, 40)} {passage} {prose(rng, 40)}", f"{prose(rng, 40)} {passage}", line, f"{line} more\nlast", f"{short}\n{prose(rng, 99)}", None, f"{prose(rng, 70)}\n{short}"]
    got = paragraph_dedup.remove_repeated_paragraphs(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    found = {r.doc_id: r for r in got.collect()}
    assert [found[i].n_repeated > 0 for i in range(7)] == [False, True, False, True, False, False, False]
    assert found[0].text == texts[0] and found[3].text == "\nlast" and found[5].text == ""


def test_digest_index_keeps_largest_id_and_grows(spark, docs, rows):
    spark.sql("DROP TABLE IF EXISTS digests_for_test")
    index = DigestIndex(spark, "digests_for_test", 4)
    half = docs.where("doc_id < 31")
    assert index.take_new(half).count() == half.select(F.coalesce("text", F.lit(""))).distinct().count()
    for part in (half, docs, docs):
        index.add(part)
    texts: dict[str, list] = {}
    for doc_id, text, _ in rows:
        texts.setdefault(text or "", []).append(doc_id)
    got = index.annotate(docs).collect()
    assert len(got) == len(rows) and index.read().count() == len(texts)
    assert index.take_new(docs).count() == 0
    assert all(r.text_sha256 in {hashlib.sha256(t.encode()).hexdigest() for t in texts} for r in got)
    spark.sql("DROP TABLE digests_for_test")
    fresh = DigestIndex(spark, "digests_for_test", 4)
    fresh.add(docs)
    for r in fresh.annotate(docs).collect():
        copies = next(ids for t, ids in texts.items() if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256)
        assert (r.keep_id, r.group_size) == (max((i for i in copies if i is not None), default=None), len(copies))
    spark.sql("DROP TABLE digests_for_test")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_matches_whole_texts(rows, name):
    texts = [r[1] or "" for r in rows] + [" lead", "trail ", "a  b", "tab \t x", "line \n y", "  z", "it's  ' s"]
    ids, counts = WordEncoder(f"{FOLDER}/{name}").encode(pa.array(texts))
    plain = Tokenizer.from_file(f"{FOLDER}/{name}")
    plain.encode_special_tokens = True
    expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert [list(x) for x in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_token_files_hold_all_ids_in_order(spark, docs, rows, tmp_path):
    path, name = f"{tmp_path}/tokens", f"{FOLDER}/byte_bpe_50k.json"
    token_files.write_token_files(docs, path, name)
    plain = Tokenizer.from_file(name)
    expected = {}
    for doc_id, text, _ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        expected.setdefault(doc_id, []).append(zlib.crc32(np.array(ids, "<u4").tobytes()))
    start = 0
    for r in token_files.token_positions(spark, path).orderBy("start").collect():
        assert r.start == start and r.ids_crc32 in expected[r.doc_id]
        start += r.n_tokens
    one = token_files.read_token_files(spark, path).where("doc_id = 9")
    assert one.count() == 1
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,9)]" in one._jdf.queryExecution().toString()


def test_packing_places_every_id_once(spark, docs, rows):
    name = f"{FOLDER}/word_bpe_49k.json"
    pieces = curve_packing.pack(docs, name, end_id=2, length=256).toPandas()
    plain = Tokenizer.from_file(name)
    total = sum(len(plain.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows)
    assert pieces.length.sum() == total
    for _, held in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(held.offset) == list(held.length.cumsum() - held.length)
        size = int(held.length.sum())
        assert size == 256 or size & (size - 1) == 0
    ids = np.array(plain.encode(rows[43][1], add_special_tokens=False).ids + [2], "<u4")
    for p in pieces[pieces.doc_id == 43].itertuples():
        assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) and p.doc_tokens == len(ids)


def test_cells_are_projections_of_trigrams():
    texts = ["", "a", "ab", "made-up words " * 40, "ééé"]
    signs = np.random.default_rng(7).integers(0, 2, (curve_packing.DIMENSIONS, 1 << 16)) * 2 - 1
    data = "".join(texts).encode() + b"\0\0"
    at = 0
    for text, cells in zip(texts, curve_packing.text_cells(pa.array(texts)).T):
        size = len(text.encode())
        grams = [int.from_bytes(data[i : i + 3], "little") * 2654435769 % 2**32 >> 16 for i in range(at, at + size)]
        mean = signs[:, grams].sum(axis=1) / max(size, 1)
        assert cells.tolist() == np.clip((mean + 0.4) / 0.8 * 1024, 0, 1023).astype(int).tolist()
        at += size


def test_hilbert_neighbours_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(np.arange(8), np.arange(8), np.arange(8))).reshape(3, -1)
    keys = curve_packing.hilbert_keys(grid, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[:, np.argsort(keys)], axis=1)).sum(axis=0) == 1).all()


def test_sampled_pieces_decode_to_the_text_and_repeat(spark, docs, rows):
    model = f"{FOLDER}/piece_bpe_32k.model"
    encoded = piece_sampling.encode_sampled(docs, model)
    first, again = ({(r.doc_id, tuple(r.pieces)) for r in df.collect()} for df in (encoded, piece_sampling.encode_sampled(docs.repartition(7), model)))
    assert first == again
    decoded = sorted((str(r.doc_id), r.text) for r in piece_sampling.decode(encoded, model).collect())
    assert decoded == sorted((str(r[0]), r[1] or "") for r in rows)
    other = {(r.doc_id, tuple(r.pieces)) for r in piece_sampling.encode_sampled(docs, model, seed=1).collect()}
    assert other != first


def test_decoding_takes_no_python_worker(spark):
    model = f"{FOLDER}/piece_bpe_32k.model"
    texts = ["", "  made-up  words\n", "naïve 🙂 \t über", "a\0b"]
    ids, counts = piece_sampling.lattices(model, 1.0).sample(pa.array(texts), np.arange(4))
    pieces = [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    rows = list(enumerate([*pieces, None, [*pieces[1], None]]))
    decoded = piece_sampling.decode(spark.createDataFrame(rows, "doc_id bigint, pieces array<int>"), model)
    assert [r.text for r in decoded.orderBy("doc_id").collect()] == [*texts, None, None]
    assert "EvalPython" not in decoded._jdf.queryExecution().executedPlan().toString()


def test_segmentations_come_up_by_weight():
    lattices = piece_sampling.PieceLattices(f"{FOLDER}/piece_bpe_32k.model", 0.0)
    ids, counts = lattices.sample(pa.array(["the"] * 4000), np.arange(4000))
    found = {tuple(x) for x in np.split(ids, np.cumsum(counts)[:-1])}
    share = [sum(1 for x in np.split(ids, np.cumsum(counts)[:-1]) if tuple(x) == s) / 4000 for s in found]
    # Without weights all segmentations are equally likely.
    assert max(share) - min(share) < 0.05 and len(found) > 3


def test_short_words_filtered_together_have_the_lattices_of_single_ones():
    lattices = piece_sampling.PieceLattices(f"{FOLDER}/piece_bpe_32k.model", 1.0)
    words = [" the", " ", " naïve", " 漢字🙂", " \0", " internationalisation", " " + "\ue000" * 25]
    node, single = 5, ([], [], [])
    for word in words:
        lattices._filter(word, node, *single)
        node += len(word) + 1
    *together, large = lattices._filter_short(words, 5)
    assert large.tolist() == [True] * 6 + [False]
    size = sum(source < node - len(words[-1]) - 1 for source in single[1])
    assert [x[:size].tolist() for x in together] == [x[:size] for x in single]


def test_remembered_lattices_are_bounded_by_their_ways(monkeypatch):
    monkeypatch.setattr(piece_sampling, "WAYS", 1000)
    lattices = piece_sampling.PieceLattices(f"{FOLDER}/piece_bpe_32k.model", 1.0)
    for i in range(8):
        text = f"{i}withoutspaces" * 40
        ids, counts = lattices.sample(pa.array([text]), np.array([i]))
        assert lattices.decode(pa.ListArray.from_arrays(pa.array([0, counts[0]], pa.int32()), pa.array(ids))).to_pylist() == [text]
    assert len(lattices._words) < 8


def test_top_scores_match_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(300, 8)).round(1)
    vectors[7] = vectors[9] = vectors[200]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(300, None), (301, [1.0, None]), (302, [float("nan")] * 8), (303, [0.0] * 8), (350, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").select("vec_id", threshold_topk.whole_components("embedding").alias("vector"))
    got = threshold_topk.nearest(df, df.where("vec_id % 50 = 0 or vec_id = 303"), 5).collect()
    whole = {i: np.floor(np.array(v + [0.0] * (8 - len(v))) * 256).astype(int) for i, v in rows if i < 300 or i in (303, 350)}
    expected = set()
    for q in [i for i in whole if i % 50 == 0 or i == 303]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == expected


def test_components_beyond_32_bits_keep_their_scores(spark):
    rows = [(1, [3e8, 1.0]), (2, [2e8, 0.5]), (3, [-1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").select("vec_id", threshold_topk.whole_components("embedding").alias("vector"))
    got = {tuple(r) for r in threshold_topk.nearest(df, df.where("vec_id = 3"), 5).collect()}
    assert got == {(3, 1, 2, -256 * 256 * 200_000_000), (3, 2, 1, -256 * 256 * 300_000_000)}


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_blocks_of_vectors_meet_without_copies(spark, monkeypatch, broadcast):
    monkeypatch.setattr(threshold_topk, "CANDIDATES", 50)
    monkeypatch.setattr(threshold_topk, "QUERIES", 10)
    monkeypatch.setattr(threshold_topk, "QUERY_BLOCKS", 2)
    # Few different components give many equal scores.
    vectors = np.random.default_rng(8).integers(-2, 3, (400, 3))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, vector array<bigint>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        found = threshold_topk.nearest(df, df.where("vec_id % 10 = 0"), 3)
        got = {tuple(r) for r in found.collect()}
        assert "explode" not in found._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    expected = set()
    for q in range(0, 400, 10):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:3]
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert got == expected


def test_grammar_weighs_clauses():
    insult = (toxicity_grammar.INSULT, 4.0)
    sign = lambda s: (s, 3.0 if s == toxicity_grammar.THREAT else 0.0)
    weight = toxicity_grammar.clause_weight
    assert weight([insult]) == 4.0
    assert weight([sign(toxicity_grammar.TARGET), insult]) > 4.0 > weight([sign(toxicity_grammar.NEGATION), insult])
    assert weight([sign(toxicity_grammar.REPORT), insult]) < 4.0
    assert weight([sign(toxicity_grammar.THREAT)]) == 0.0 < weight([sign(toxicity_grammar.THREAT), sign(toxicity_grammar.TARGET)])


def test_toxicity_is_learned_for_unseen_texts(spark):
    rng = random.Random(8)
    # Made-up insults that share a stem.
    rows = [(prose(rng, 40) + (f" grumbl{rng.choice('abcdef')}x." if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame([*rows, (None, 0), ("", None)], "text string, toxic int")
    model = toxicity_grammar.fit(df.limit(300))
    got = toxicity_grammar.score(df, model).collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in got)


def test_labels_kept_apart_are_drawn_before_texts(spark):
    """Half of the clean labels are drawn; the score still keeps their base rate.  A column named like the label is no label."""
    rng = random.Random(9)
    # Made-up insults that share a stem.
    rows = [(i, prose(rng, 40) + (f" grumbl{rng.choice('abcdef')}x." if i % 9 == 0 else ""), "x") for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, None)], "doc_id bigint, text string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 9 == 0)) for i in range(900)] + [(900, None), (7777, 0)], "doc_id bigint, toxic int")
    model = toxicity_grammar.fit_to_labels(docs, labels, sample_rows=400)
    got = toxicity_grammar.score(docs, model).collect()
    assert all((r.toxicity >= 0.5) == (r.doc_id % 9 == 0) for r in got if r.doc_id < 900)
    assert abs(sum(r.toxicity for r in got) - 100) < 10
    assert toxicity_grammar.score(docs, toxicity_grammar.fit_to_labels(docs, labels.limit(0))).count() == 901


def test_copies_of_a_labelled_text_reach_the_regression_once(spark, monkeypatch):
    rng = random.Random(10)
    # Made-up insults; one clean text fills most of the rows.
    texts = [(prose(rng, 20) + (" grumblax." if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(80)]
    seen = []
    solve = toxicity_grammar._logistic
    monkeypatch.setattr(toxicity_grammar, "_logistic", lambda x, y, weights: seen.append((len(x), weights.sum())) or solve(x, y, weights))
    df = spark.createDataFrame(texts + [texts[1]] * 500, "text string, toxic int")
    toxicity_grammar.fit(df)
    assert seen == [(80, 580.0)]


def test_url_rules_and_templates(spark):
    urls = ["HTTP://A.Example.NET/en/1?x", "https://example.com/de/9", "http://b.org/fr/", "http://b.org", None, "no host", "http://badexample.com/de/1"]
    rows = [(i, u, None) for i, u in enumerate(urls)]
    rows += [(100 + i, f"http://h.test/{'spam' if i % 2 else 'news'}/{i}", i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "page_id bigint, url string, bad int")
    got = {r.page_id: r for r in url_templates.judge_urls(df, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]).collect()}
    assert [got[i].rule for i in range(7)] == ["example.net/en/", "example.com/de/", "org/fr/", None, None, None, None]
    assert (got[0].host, got[0].path, got[3].path, got[4].host, got[5].path) == ("a.example.net", "/en/1", "", "", "")
    assert {(got[100 + i].template, got[100 + i].verdict) for i in range(200)} == {("/news/*", "allow"), ("/spam/*", "block")}


def test_bad_section_among_hundreds_is_blocked(spark):
    # Made-up host with 300 sections of 20 labelled pages; all pages of one are bad.
    name = lambda i: "".join(chr(97 + int(d)) for d in f"{i:03}")
    rows = [(i * 20 + k, f"http://h.test/{name(i)}/{k}", int(i == 123)) for i in range(300) for k in range(20)]
    got = url_templates.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string, bad int"), [], []).collect()
    assert {(r.template, r.verdict) for r in got if r.page_id // 20 == 123} == {("/bcd/*", "block")}
    assert {(r.template, r.verdict) for r in got if r.page_id // 20 != 123} == {("/*/*", "allow")}


def test_empty_tables_give_no_rows(spark, nothing, tmp_path):
    assert repeated_strings.remove_repeats(nothing).count() == 0
    assert similarity_join.near_duplicates(nothing).count() == 0
    assert paragraph_dedup.remove_repeated_paragraphs(nothing).count() == 0
    assert curve_packing.pack(nothing, f"{FOLDER}/word_bpe_49k.json", 2).count() == 0
    token_files.write_token_files(nothing, f"{tmp_path}/none", f"{FOLDER}/byte_bpe_50k.json")
    assert token_files.token_positions(spark, f"{tmp_path}/none").count() == 0
    assert piece_sampling.encode_sampled(nothing, f"{FOLDER}/piece_bpe_32k.model").count() == 0
    model = toxicity_grammar.fit(nothing.select("text", F.lit(1).alias("toxic")))
    assert toxicity_grammar.score(nothing, model).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, vector array<int>")
    assert threshold_topk.nearest(vectors, vectors, 5).count() == 0
    assert url_templates.judge_urls(spark.createDataFrame([], "page_id bigint, url string, bad int"), [], ["a/"]).count() == 0

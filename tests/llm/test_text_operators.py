"""The operators against direct calculations on small tables with odd rows."""

import hashlib
import os
import re
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerotally.llm import (byte_bpe, components, fingerprints, language_id, line_dedup, minhash,
                           packing, passages, substring_dedup, suffix_dedup, token_files, top_k)
from aerotally.llm.queries import tokenizer_file

WORDS = [f"w{k}" for k in range(400)]


def prose(seed, count, vocabulary=WORDS):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(vocabulary, count))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: passages that repeat, copies, near copies, empty and null ones."""
    passage, long = prose(1, 60), prose(2, 300)
    near = long.split(" ")
    near[150] = "changed"
    return {1: prose(3, 40) + " " + passage + " " + prose(4, 30), 2: passage, 3: long,
            4: " ".join(near), 5: long, 6: "", 7: None, 8: "a b", 9: "a b", 10: "  \t\n ",
            11: prose(5, 20) + "\n" + passage[:150] + "é" + prose(6, 9), 12: "ab" * 400,
            13: "12 345", 14: prose(7, 5000), 15: "née " + long.upper(), 16: "x" * 3000}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """``texts`` with columns whose names the operators use themselves."""
    rows = [(i, t, "mine", i, True) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, start long, kept boolean")


def empty(docs):
    return docs.limit(0)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_substring_dedup(docs, texts):
    first = {}
    for i, text in texts.items():
        own = words(text)
        for p in range(len(own) - 12):
            first.setdefault(tuple(own[p:p + 13]), i)
    found = substring_dedup.drop_repeated(docs).select("row.*", "n_words", "n_removed",
                                                       F.col("kept").alias("left")).collect()
    assert len(found) == len(texts)
    for row in found:
        own = words(texts[row["doc_id"]])
        gone = {p + k for p in range(len(own) - 12) for k in range(13)
                if first[tuple(own[p:p + 13])] < row["doc_id"]}
        assert row["left"] == " ".join(w for k, w in enumerate(own) if k not in gone)
        assert (row["n_words"], row["n_removed"]) == (len(own), len(gone))
    assert substring_dedup.drop_repeated(empty(docs)).count() == 0


def test_automaton_finds_the_earliest_holder():
    rng = np.random.default_rng(0)
    for _ in range(100):
        sequences = [rng.choice(list("abc"), rng.integers(1, 15)).tolist() for _ in range(5)]
        automaton = substring_dedup.SuffixAutomaton()
        for k, sequence in enumerate(sequences):
            expected = [next((j for j in range(k) if "".join(sequence[p:p + 3]) in
                              "".join(sequences[j])), None) for p in range(len(sequence) - 2)]
            assert automaton.holders(sequence, 3) == expected
            automaton.add(sequence, k)


def test_suffix_dedup(docs, texts):
    starts = defaultdict(int)
    data = {i: (t or "").encode() for i, t in texts.items()}
    for body in data.values():
        for p in range(len(body) - 199):
            starts[body[p:p + 200]] += 1
    found = suffix_dedup.drop_repeated(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        body = data[row["row"]["doc_id"]]
        gone = np.zeros(len(body), bool)
        for p in range(len(body) - 199):
            if starts[body[p:p + 200]] > 1:
                gone[p:p + 200] = True
        assert bytes(row["kept"]) == bytes(b for b, g in zip(body, gone) if not g)
        assert row["n_spans"] == len(re.findall("1+", "".join("01"[int(g)] for g in gone)))
    assert suffix_dedup.drop_repeated(empty(docs)).count() == 0


def test_repeated_starts_of_random_strings():
    rng = np.random.default_rng(1)
    for _ in range(100):
        data = rng.integers(97, 97 + rng.integers(1, 4), rng.integers(1, 120)).astype(np.uint8)
        size, body = int(rng.integers(1, 12)), data.tobytes()
        windows = [body[p:p + size] for p in range(len(body) - size + 1)]
        assert (suffix_dedup.repeated_starts(data, size)[:len(windows)].tolist()
                == [windows.count(w) > 1 for w in windows])


def test_near_duplicates(docs, texts):
    sets = {}
    for i, text in texts.items():
        own = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
        sets[i] = {tuple(own[p:p + 5]) for p in range(max(1, len(own) - 4))} if own else set()
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if v == old else v for k, v in root.items()}
    found = {r["doc_id"]: r for r in minhash.near_duplicates(docs).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == root
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert minhash.near_duplicates(empty(docs)).count() == 0


@pytest.mark.parametrize("count", [7, 12, 24])
def test_all_links_between_short_texts_are_found(spark, count):
    rng = np.random.default_rng(count)
    own = [" ".join(map(str, rng.integers(0, 10**6, count))) for _ in range(10_000)]  # made-up words
    added = (count - 4) // 3  # as many more words as leave 0.75 or more in common
    more = [text + "".join(f" {w}" for w in rng.integers(0, 10**6, added)) for text in own]
    docs = spark.createDataFrame(list(enumerate(own + more)), "doc_id long, text string") \
        .repartition(8)
    missed = minhash.near_duplicates(docs).where(f"component_id <> doc_id % {len(own)}")
    assert missed.count() == 0


def test_short_texts_with_a_common_phrase_are_linked_exactly(spark):
    phrase = "thank you for the kind words about"  # three shingles that all texts share
    texts = {i: f"{phrase} w{i // 4} " + " ".join(f"x{i // 4}" for _ in range(i % 4))
             for i in range(2000)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(8)
    sets = {i: {tuple(words(t)[p:p + 5]) for p in range(len(words(t)) - 4)}
            for i, t in texts.items()}
    found = {r["doc_id"]: r["component_id"] for r in minhash.near_duplicates(docs).collect()}
    for first in range(0, 2000, 4):  # texts of different fours have at most 3 of 5 in common
        root = {i: i for i in range(first, first + 4)}
        for i in root:
            for j in range(i + 1, first + 4):
                if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    root = {k: min(root[i], root[j]) if v in (root[i], root[j]) else v
                            for k, v in root.items()}
        assert {i: found[i] for i in root} == root


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 30)] + [(100, k) for k in range(101, 120)] + [(7, 7)]
    found = dict(map(tuple, components.roots(
        spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {k: 1 for k in range(2, 31)} | {k: 100 for k in range(101, 120)}


def test_line_dedup(spark):
    line = "This line is shared by many documents, word for word."
    rows = [(i, f"{i}\n  {line.upper() if i % 2 else line}\t\nend") for i in range(1, 7)]
    rows += [(7, None), (8, ""), (9, "short\nshort"), (None, line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["row"]["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept"])
             for r in line_dedup.drop_shared_lines(docs).collect()}
    for i in range(1, 6):
        assert found[i] == (3, 1, f"{i}\nend")
    assert found[6] == (3, 0, rows[5][1])
    assert found[7] == found[8] == (1, 0, "")
    assert found[9] == (2, 0, "short\nshort")
    assert found[None] == (1, 1, "")
    assert line_dedup.drop_shared_lines(empty(docs)).count() == 0


def test_byte_bpe_round_trip(docs, texts):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    whole = byte_bpe.encoding(open(ranks, "rb").read())
    for row in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect():
        text = texts[row["doc_id"]] or ""
        assert bytes(row["bytes"]) == text.encode()
        assert np.frombuffer(row["ids"], "<u4").tolist() == whole.encode_ordinary(text)


def test_pieces_of_a_long_text_encode_alike():
    encoder = byte_bpe.encoding(open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb").read())
    text = "It's  a\n\n test, isn't it?  \t Yes 123 été  \n" * 30
    parts = byte_bpe.pieces(text, 50)
    assert len(parts) > 10 and "".join(parts) == text
    assert [i for p in parts for i in encoder.encode_ordinary(p)] == encoder.encode_ordinary(text)


ODD_TEXTS = ["", "  a  b\n\n c \n", " x", "a ", "\t a\tb  c\n d", "<|endoftext|> hi", "a\n b",
             "é́ Σας ΟΔΟΣ Σ", "x\x1c y\x85 z\xa0 q", "don't 's x.'s y'ys 12a3.b, isn't ‘q’s",
             "日本語 テスト　  x", "a   b"]


@pytest.mark.parametrize("name, keeps_space", [("byte_bpe_50k.json", True),
                                               ("word_bpe_49k.json", False)])
def test_pieces_encode_as_whole_texts(name, keeps_space):
    import pyarrow as pa
    from tokenizers import Tokenizer

    from aerotally.llm.token_cache import PieceEncoder

    definition = open(tokenizer_file(name), "rb").read()
    ids, begins = PieceEncoder(definition, keeps_space).encode(pa.array(ODD_TEXTS))
    whole = Tokenizer.from_str(definition.decode())
    whole.encode_special_tokens = True
    assert [ids[a:b].tolist() for a, b in zip(begins[:-1], begins[1:])] == [
        e.ids for e in whole.encode_batch(ODD_TEXTS, add_special_tokens=False)]


def test_token_files(spark, docs, texts, tmp_path):
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    token_files.write(docs, vocabulary, f"{tmp_path}/ids")
    expected = {r["doc_id"]: bytes(r["ids"]) for r in
                token_files.encode(docs, vocabulary, 0).collect()}
    found = token_files.read(spark, f"{tmp_path}/ids").orderBy("doc_id").collect()
    assert {r["doc_id"]: bytes(r["ids"]) for r in found} == expected
    assert [r["start"] for r in found] == np.cumsum([0] + [r["n_tokens"] for r in found])[:-1].tolist()
    few = token_files.read_documents(spark, f"{tmp_path}/ids", [3, 7, 99]).collect()
    assert {r["doc_id"]: bytes(r["ids"]) for r in few} == {i: expected[i] for i in (3, 7)}
    token_files.write(empty(docs), vocabulary, f"{tmp_path}/none")
    assert token_files.read(spark, f"{tmp_path}/none").count() == 0


def test_packing(docs, texts):
    found = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 1, 512,
                                   with_ids=True).collect()
    assert {r["doc_id"] for r in found} == set(texts)
    sequences = defaultdict(list)
    for r in found:
        assert len(r["ids"]) == 4 * r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 512
    assert len(sequences) <= sum(r["length"] for r in found) // 512 + 2


def test_best_fit_respects_every_capacity():
    lengths = np.random.default_rng(2).integers(1, 60, 500)
    sequence, _ = packing.best_fit(lengths, (100, 4, 3000))
    for own in (lengths[sequence == s] for s in np.unique(sequence)):
        assert own.sum() <= 100 and len(own) <= 4
        assert (own ** 2).sum() <= 3000 or len(own) == 1


def test_language_id(spark):
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "keit"]}

    def text(lang, seed):
        rng = np.random.default_rng(seed)
        return " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(60))

    rows = [(k, text(lang, k), lang) for k in range(80) for lang in [("aa", "bb")[k % 2]]]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(labelled.where("doc_id < 40"))
    found = language_id.identify(labelled.where("doc_id >= 40"), model).collect()
    assert all(r["lang_pred"] == ("aa", "bb")[r["doc_id"] % 2] and r["accepted"] for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {tuple(r) for r in language_id.identify(odd, model).collect()} == {
        (i, "und", 0.0, False) for i in (1, 2, 3)}
    assert language_id.fit(labelled.limit(0)) == {}


def test_fingerprints(docs, texts):
    information = fingerprints.pair_information(docs)
    found = {r["doc_id"]: r["fingerprint"] for r in
             fingerprints.fingerprint(docs, information).collect()}
    assert found[3] == found[5] and found[6] == found[7] == ""
    chains = {i: fingerprints.bloom_chain(fingerprints.features((t or "").encode(), information))
              for i, t in texts.items()}
    assert fingerprints.likeness(chains[3], chains[4]) > 0.7
    assert fingerprints.likeness(chains[3], chains[14]) < 0.3
    assert fingerprints.likeness(chains[6], chains[3]) == 0.0


def test_next_document_wraps_around(docs, texts):
    import pyarrow as pa

    def pair(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows]), pa.array([hashlib.md5(r[2].encode()).hexdigest()
                                                       for r in rows])], ["doc_id", "after"])

    found = dict(map(tuple, fingerprints.map_with_next(
        docs, pair, "doc_id long, after string").collect()))
    order = sorted(texts, reverse=True)
    assert found == {i: hashlib.md5((texts[j] or "").encode()).hexdigest()
                     for i, j in zip(order, order[1:] + order[:1])}


def test_top_k(spark):
    rng = np.random.default_rng(3)
    vectors = {k: rng.integers(-3, 4, 8) / 4 for k in range(300)}
    rows = [(k, v.tolist()) for k, v in vectors.items()]
    rows += [(None, [1.0] * 8), (900, None), (901, [1.0, None] * 4), (902, [float("inf")] * 8),
             (903, []), rows[5]]
    found = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                        F.col("vec_id") % 50 == 0, 7).collect()
    expected = set()
    for q in range(0, 300, 50):
        scores = sorted((-int(np.floor(1024 * v) @ np.floor(1024 * vectors[q])), k)
                        for k, v in vectors.items() if k != q)[:7]
        expected |= {(q, r + 1, k, -s) for r, (s, k) in enumerate(scores)}
    assert {tuple(r) for r in found} == expected


def test_top_k_of_repeated_ids_and_odd_rows(spark):
    rows = [(1, [1.0, 2.0], True), (1, [2.0, 2.0], True), (1, [1.0, 2.0], True),
            (2, [1.0, 1.0], None), (2, [3.0, -1.0], False), (3, [0.0, -1.0], False),
            (4, [1.0, 1.0, 1.0], True), (None, [9.0, 9.0], True), (5, None, True)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, asks boolean")
    found = top_k.top_k(table, F.col("asks"), 4, 1)
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, 2, 4), (1, 2, 2, 4), (1, 3, 2, 3), (1, 4, 2, 1)]
    assert top_k.top_k(table.limit(0), F.col("asks"), 4).count() == 0


def test_queries_share_each_reading_of_the_lists(monkeypatch):
    rng = np.random.default_rng(4)
    candidates, queries = rng.integers(-90, 90, (500, 6)), rng.integers(-9, 9, (20, 6))
    order, values = top_k.sorted_lists(candidates)
    read, depths = top_k.read_lists, []
    monkeypatch.setattr(top_k, "read_lists", lambda *a: depths.append(a[2]) or read(*a))
    found = top_k.search(queries, order, values, np.full(20, 5))
    assert len(depths) <= 4 * 3
    for query, left in zip(queries, found):
        scores = candidates @ query
        assert set(np.flatnonzero(scores >= np.sort(scores)[-5])) <= set(left)
    assert sum(map(len, found)) < 20 * 500 / 2


def test_pipeline_keeps_columns_and_packs(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf0001).columns == docs.columns
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.count() > 100 and packed.where("length > 4096").isEmpty()
    assert packed.where("octet_length(ids) = 4 * length and crc32(ids) = ids_crc32").count() \
        == packed.count()


@pytest.mark.parametrize("size", [1, 40, minhash.SKETCH - 1, minhash.SKETCH, 3 * minhash.SKETCH])
def test_sketches_lose_no_pair_of_similar_sets(size):
    rng = np.random.default_rng(size)
    base = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
    sets = [np.unique(np.concatenate([
        rng.choice(base, max(1, int(len(base) * rng.uniform(0.75, 1))), replace=False),
        rng.integers(0, 2**64, int(size * rng.uniform(0, 0.2)), dtype=np.uint64)])) for _ in range(20)]
    rows, last = minhash._padded([s.astype("<u8").tobytes()[:8 * minhash.SKETCH] for s in sets])
    for one in range(len(sets) - 1):
        rest = np.arange(one + 1, len(sets))
        common = np.array([len(np.intersect1d(sets[one], sets[k])) for k in rest])
        union = np.array([len(np.union1d(sets[one], sets[k])) for k in rest])
        linked = 100 * common >= minhash.PERCENT * union
        found = minhash._linkable(rows, last, one, rest)
        assert found[linked].all()
        if max(map(len, sets)) < minhash.SKETCH:
            assert (found == linked).all()


def test_rows_with_null_or_repeated_ids_are_judged_by_their_own_text(spark):
    import corpus_pipeline

    copy = prose(21, 80)
    rows = [(1, copy), (2, copy + " more"), (2, prose(22, 80)), (3, prose(23, 80)),
            (3, prose(24, 80)), (None, prose(25, 80)), (None, prose(26, 80))]  # made-up texts
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert {tuple(r) for r in left} == set(rows) - {rows[1]} and len(left) == len(rows) - 1

    mixed = [(None, "the cat sat on the mat"), (7, "the dog ran to the house"), (7, "12 345")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in mixed],
                                 "doc_id long, text string, lang string")
    left = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert {(r["doc_id"], r["text"]) for r in left} == set(mixed[:2])


def test_texts_that_share_an_id_are_not_one_node(spark):
    one, two = prose(31, 80), prose(32, 80)  # made-up texts
    rows = [(5, one), (5, two), (3, one + " more"), (9, two + " more")]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"], r["component_id"]) for r in found.collect()) \
        == [(3, 3), (5, 3), (5, 5), (9, 5)]


def test_blocks_of_a_band_grow_with_its_nodes(spark):
    count = 20 * minhash.BLOCK
    rows = spark.range(count).selectExpr("1L band", "id node", f"if(id < {count - 3}, 0, id) root")
    assert minhash._dealt(rows).agg(F.sum(F.col("last") + 1)).first()[0] < 1.01 * count


def test_nodes_of_different_groups_meet_once(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 4)
    roots = {(band, node): node % groups if node % 3 else 0
             for band, groups in ((1, 2), (2, 5), (3, 30), (4, 1)) for node in range(30)}
    rows = spark.createDataFrame([(*k, r) for k, r in roots.items()], "band long, node long, root long")
    met = defaultdict(list)
    for r in minhash._dealt(rows).collect():
        for other in range(r["last"] + 1):
            met[r["band"], min(r["own"], other), max(r["own"], other)].append((r["node"], r["own"]))
    pairs = [(band, *sorted((a, b))) for (band, low, high), nodes in met.items()
             for k, (a, one) in enumerate(nodes) for b, two in nodes[:k]
             if roots[band, a] != roots[band, b] and (low == high or one != two)]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {(band, a, b) for band, a in roots for b in range(a + 1, 30)
                          if roots[band, a] != roots[band, b]}


def test_substring_dedup_of_crowded_anchors(docs, texts, monkeypatch):
    monkeypatch.setattr(passages, "CROWDED_MARKS", 0)
    test_substring_dedup(docs, texts)


def largest_group(spark, phrase, tokenize, length, anchor, across_documents):
    """Most passages of one anchor when made-up texts share only ``phrase``."""
    rng = np.random.default_rng(41)
    rows = [(i, " ".join([*map(str, own[:20]), phrase, *map(str, own[20:])]))
            for i, own in enumerate(rng.integers(10**11, 10**12, (14_000, 40)).tolist())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    filters = passages.repeated_anchors(docs, tokenize, length, anchor, across_documents)
    found = passages.passages(docs, tokenize, filters, length, anchor, bytes)
    return found.groupBy("anchor").count().agg(F.max("count")).first()[0] or 0


def test_a_common_phrase_makes_no_large_group_of_word_passages(spark):
    phrase = "all rights reserved by us and by those who wrote this text"
    assert largest_group(spark, phrase, substring_dedup.word_tokens, 13, 5, True) < 10_000


def test_a_common_footer_makes_no_large_group_of_byte_passages(spark):
    footer = " ".join(f"footer{k}" for k in range(20))
    assert largest_group(spark, footer, suffix_dedup.byte_tokens, 200, 64, False) < 10_000


def test_suffix_dedup_of_crowded_anchors(docs, texts, monkeypatch):
    monkeypatch.setattr(passages, "CROWDED_MARKS", 0)
    test_suffix_dedup(docs, texts)


def test_very_long_white_space_is_encoded(spark):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(ranks, "rb") as source:
        encoder = byte_bpe.encoding(source.read())
    run = 300_000  # the library still manages this one
    texts = ["a." + " " * run + "b c", "a" + "\n" * run + "b", "a" + " " * run, " " * run + "\tb"]
    for text in texts:
        expected = np.array(encoder.encode_ordinary(text), "<u4").tobytes()
        with open(ranks, "rb") as source:
            assert byte_bpe._ids(text, source.read(), byte_bpe.SPLIT_PATTERN) == expected
    long = ["x" + " " * 2_000_000 + "word", "x" + " " * 2_000_000]
    docs = spark.createDataFrame(list(enumerate(long)), "doc_id long, text string")
    found = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).orderBy("doc_id").collect()
    assert [bytes(r["bytes"]).decode() for r in found] == long


def test_pipeline_keeps_unlabelled_documents_and_layout(spark):
    """Made-up documents without labels, with lines and indentation, one passage repeated."""
    import corpus_pipeline

    passage = prose(91, 30)
    rows = [(1, None, f"def f(x):\n    return x\n\n{passage}\n  the end "), (2, None, ""),
            (3, None, None), (4, None, f"  other\n\ttext {passage}\n  and\n more"), (5, None, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 4, 5]
    left = {r["doc_id"]: r["text"] for r in
            corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert left == {1: rows[0][2], 2: "", 3: "", 4: "  other\n\ttext and\n more", 5: ""}


def shuffle_files(spark):
    """Names of all shuffle files that the session has on disk."""
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager() \
        .diskBlockManager().getAllFiles().mkString("\n").split("\n")
    return {f for f in files if "/shuffle_" in f}


def test_finding_repeated_anchors_leaves_no_shuffle_files(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat_ws(
        " ", F.transform(F.sequence(F.lit(1), F.lit(40)), lambda k: k * (F.col("id") % 200))
    ).alias("text"))
    before = shuffle_files(spark)
    filters = passages.repeated_anchors(docs, substring_dedup.word_tokens, 13, 5, True).value
    assert filters.anchors
    for _ in range(100):  # Spark deletes them on the side
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before

"""Corpus operators against plain restatements, on small tables with odd rows."""

import os
import string
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import (byte_bpe, components, decontaminate, embeddings, line_dedup,
                           pair_bpe, quality, queries, secrets, simhash, token_store, warc)

DOC = "doc_id long, text string, source string, component_id long"


def docs(spark, texts, sources=None):
    """Rows with an extra column whose name clashes with a result column."""
    return spark.createDataFrame(
        [(i, t, (sources or {}).get(i, "a"), -1) for i, t in enumerate(texts)], DOC)


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component for r in components.connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 160)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    codes = rng.integers(-2**63, 2**63, 400)
    near = [int(c) ^ (1 << int(b)) for c, b in zip(codes[:150], rng.integers(0, 63, 150))]
    codes = np.unique(np.concatenate([codes, near, [0]]).astype(np.int64))
    table = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)], "node long, code long")
    links = simhash.near_codes(table, 2, leaf_rows=16)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    forest = components.Forest(len(codes))
    forest.link(*np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= 2))
    roots = forest.roots(np.arange(len(codes)))
    assert [found.get(i, i) for i in range(len(codes))] == roots.tolist()


def test_simhash_documents_with_nulls_copies_and_long_texts(spark):
    long = " ".join(f"w{i}" for i in range(90_000))
    rows = simhash.near_duplicates(docs(spark, ["A b c d", None, "", "a B  c\nd", long, " \t"])).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 1, 2: 1, 3: 0, 4: 4, 5: 1}
    assert {r.code for r in rows if r.doc_id in (1, 2, 5)} == {0}
    assert simhash.near_duplicates(docs(spark, ["x"]).limit(0)).count() == 0


def test_secrets_known_shapes_and_random_strings(spark):
    # Made-up credentials for the test.
    random = "q7Zp2XvB9mKd4TfR8wLs1NcY6hGj3VuE"
    texts = [f"é Password = 'abc123' {random} end", "token: abc", "AKIA" + "Z9" * 8 + " x",
             "0123456789abcdef0123456789", None, "", "internationalisation1internationalisation1"]
    rows = {r.doc_id: [(s.kind, s.begin, s.stop) for s in r.spans]
            for r in secrets.find_secrets(docs(spark, texts)).collect()}
    start = texts[0].index(random)
    assert rows[0] == [("assign", 2, 20), ("random", start, start + len(random))]
    assert rows[1] == rows[4] == rows[5] == rows[6] == []
    assert rows[2] == [("access", 0, 20)] and rows[3] == [("hex", 0, 26)]


def test_random_keys_of_every_encoding_are_found(spark):
    # Made-up keys for the test, among as many made-up names that are no secrets.
    low, up, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    alphabets = {"hex": digits + "abcdef", "base32": up + "234567", "small base32": low + "234567",
                 "base36": low + digits, "capital base36": up + digits, "base62": low + up + digits,
                 "base64": low + up + digits + "+/"}
    rng = np.random.default_rng(6)
    keys = [(name, n, "".join(rng.choice(list(letters), n)))
            for name, letters in alphabets.items() for n in (20, 32, 40, 64) for _ in range(200)]
    names = [("name", 0, "_".join(rng.choice(["user", "table", "index", "backup", "report"], 6)) + f"_{i}")
             for i in range(len(keys))]
    found = secrets.random_tokens(spark.createDataFrame(keys + names, "name string, length int, found string"))
    counts = {(r.name, r.length): r["count"] for r in found.groupBy("name", "length").count().collect()}
    assert counts.pop(("name", 0), 0) < 0.01 * len(names)
    assert len(counts) == 4 * len(alphabets) and min(counts.values()) >= 0.85 * 200


def test_archives_return_every_payload(spark, tmp_path):
    html = ["<p>é</p>" * 9000, "same", "same", None, "", "a\r\n\r\nWARC/1.1\r\n\r\nb"]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://x/{i} y", h)
                                   for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/warc", segment_bytes=5000, chunk_bytes=700)
    rows = {int(r.record_id.split(":")[2]): r for r in
            warc.read_archives(spark, f"{tmp_path}/warc").collect()}
    assert all(r.problem is None for r in rows.values()) and len(rows) == len(html)
    assert [k for k, r in sorted(rows.items()) if r.record_type == "revisit"] == [2, 4]
    assert all(bytes(rows[i].payload) == (html[i] or "").encode() for i in (0, 1, 3, 5))
    assert rows[2].payload_bytes == 4 and rows[2].refers_to == rows[1].record_id


def test_missing_segment_is_reported():
    parts = warc.parse_records(b"".join(r + warc.END for r in warc.page_records(
        "p", None, b"x" * 100, None, "d", 60, 30)))
    names = ("record_id", "origin_id", "segment", "total_length", "kind", "uri", "refers_to",
             "payload_digest", "block")
    rows = [dict(zip(names, p)) for p in parts]
    assert warc._reassemble("p", rows)[6] == b"x" * 100
    assert "missing" in warc._reassemble("p", [rows[0], *rows[2:]])[7]
    assert "length" in warc._reassemble("p", rows[:-1])[7]


def test_boilerplate_lines_go_and_copies_stay(spark):
    texts = [f"menu\nown text {i}\n" for i in range(20)] + ["copied page\nits end"] * 15 + [None, "menu"]
    table = docs(spark, texts, {36: "other"})
    rows = {r.doc_id: r for r in line_dedup.drop_boilerplate(table, max_ratio=0.3).collect()}
    assert rows[3].text == "own text 3\n" and rows[3].dropped_lines == 1
    assert rows[25].text == "copied page\nits end" and rows[35].text is None and rows[36].text == "menu"


def test_near_copies_of_an_article_keep_its_text(spark):
    article = "\n".join(f"line {i} of an article" for i in range(30))
    texts = [f"site header\nown text {i}\nits end {i}" for i in range(200)]
    texts += [f"site header\n{article}\nlast line {i}" for i in range(3)]
    rows = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs(spark, texts)).collect()}
    assert rows == {i: t.removeprefix("site header\n") for i, t in enumerate(texts)}


def test_extra_columns_may_be_named_like_inner_ones(spark):
    table = spark.createDataFrame([(i, f"menu\nown {i}\nend {i}", "a", "x", 1, [7], 5) for i in range(9)],
                                  "doc_id long, text string, source string, boilerplate string, "
                                  "dropped_lines int, hit_words array<int>, row_key long")
    cleaned = line_dedup.drop_boilerplate(table)
    assert sorted(cleaned.columns) == sorted(table.columns)
    assert {(r.boilerplate, r.dropped_lines, r.text[:3]) for r in cleaned.collect()} == {("x", 1, "own")}
    bench = spark.createDataFrame([(1, "own 3")], "item_id long, text string")
    cut = decontaminate.remove_overlaps(table, bench, spans_only=True).filter("doc_id = 3").first()
    assert cut.text == "menu\n \nend 3".replace(" ", "", 1) and cut.hit_words == [7]
    kept = queries.keep_one_of_near_duplicates(spark, table, "")
    assert {r.row_key for r in kept.collect()} == {5} and kept.columns == table.columns


def test_header_of_one_section_is_boilerplate(spark):
    texts = [("section header\n" if i % 33 == 0 else "") + f"own text {i}\nits end {i}" for i in range(330)]
    rows = line_dedup.drop_boilerplate(docs(spark, texts)).collect()
    assert {r.doc_id: r.text for r in rows} == {i: f"own text {i}\nits end {i}" for i in range(330)}


def test_menu_of_a_small_site_is_boilerplate(spark):
    texts = [f"menu\nown text {i}" for i in range(9)]
    sites = {i: "three" if i < 3 else "four" if i < 7 else "two" for i in range(9)}
    rows = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(docs(spark, texts, sites)).collect()}
    assert rows == {i: f"own text {i}" if i < 7 else texts[i] for i in range(9)}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 16))
    vectors = np.concatenate([base, base[:60] + 0.05 * rng.normal(size=(60, 16)), base[:1], base[:1]])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    found = {r.vec_id: r for r in embeddings.near_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), shard_rows=100).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    forest = components.Forest(len(vectors))
    forest.link(*np.nonzero(near))
    assert [found[i].n_links for i in range(len(vectors))] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(vectors))] == forest.roots(np.arange(len(vectors))).tolist()
    assert all(found[i].kept and found[i].n_links == 0 for i, _ in odd)


def test_vectors_meet_no_more_others_as_the_table_grows():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40_000, 32))
    met = []
    for rows in (10_000, 40_000):
        cells = embeddings._cells(base[:rows], embeddings.cell_directions(32, rows, 0.95))
        met.append(sum((np.unique(c, return_counts=True)[1] ** 2.0).sum() for c in cells.T) / rows)
    assert met[1] < 1.5 * met[0]
    near = 0.95 * base / np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.normal(size=base.shape)
    aside -= (aside * near).sum(axis=1, keepdims=True) * near / 0.95 ** 2
    near += np.sqrt(1 - 0.95 ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    directions = embeddings.cell_directions(32, 40_000, 0.95)
    shared = (embeddings._cells(base, directions) == embeddings._cells(near, directions)).any(axis=1)
    assert shared.mean() > 0.995


def test_wavelet_matrix_access_count_and_occurrences():
    ids = np.random.default_rng(0).integers(0, 300, 5000).astype(np.uint32)
    matrix, keys, sizes = token_store.unpack(
        token_store.pack(token_store.WaveletMatrix.build(ids), [1, 2], [4000, 1000]) + b"\n")
    assert (keys, sizes) == ([1, 2], [4000, 1000]) and (matrix.ids() == ids).all()
    assert (matrix.access(np.arange(0, 5000, 7)) == ids[::7]).all()
    for token in (0, 17, 299, 5000):
        assert matrix.count(token) == (ids == token).sum()
        assert (matrix.occurrences(token) == np.flatnonzero(ids == token)).all()


def test_token_shards_hold_the_library_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["The cat's  HAT, 42!", None, "", "naïve café\n" * 50]
    token_store.write_shards(docs(spark, texts), f"{tmp_path}/ids", path, ids_per_shard=8)
    start = 0
    for r in token_store.read_shards(spark, f"{tmp_path}/ids").sort("doc_id").collect():
        ids = Tokenizer.from_file(path).encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (r.start, r.n_tokens) == (start, len(ids))
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_byte_bpe_equals_the_library_and_round_trips(spark):
    import tiktoken

    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path())
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    texts = ["Unbelievably, they're 100% naïve 🙂 日本語", "a" * 3000, "  \n\t x", None, "", "<|endoftext|>"]
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs(spark, texts))).collect()
    assert sorted(rows) == sorted(byte_bpe.encode_and_decode(docs(spark, texts)).collect())
    for r in rows:
        assert r.token_ids == library.encode_ordinary(texts[r.doc_id] or "")
        assert r.text == (texts[r.doc_id] or "")
    random, tokens, rng = byte_bpe.Transducer(ranks), list(ranks), np.random.default_rng(3)
    for _ in range(3000):
        piece = b"".join(tokens[i] for i in rng.integers(0, len(tokens), 3))
        assert piece in ranks or random.encode(piece) == library._encode_single_piece(piece)


def test_pair_index_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ["Unbelievably, they're 100% naïve 🙂 日本語", "a" * 3001, "  \n\t x\x1c", None, "",
             "x<|endoftext|>  <|endoftext|> y", "½² ÷ × ǅ"]
    rows = pair_bpe.encode_and_decode(docs(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)


def test_long_texts_are_split_alike_in_blocks(monkeypatch):
    text = "Don't  stop,\n\n  believing! 12 ça " * 40
    whole = list(byte_bpe.split_pieces(text))
    monkeypatch.setattr(byte_bpe, "LETTERS_AT_ONCE", 7)
    assert list(byte_bpe.split_pieces(text)) == whole


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 60])
def test_benchmark_windows_are_found_and_removed(spark, bytes_per_pass):
    item = "one two three four five six seven eight nine ten eleven"
    bench = spark.createDataFrame([(1, item), (2, "Short ITEM"), (3, None), (4, ""), (1, item)],
                                  "item_id long, text string")
    texts = [f"before {item.upper()}! after", "a short-item here", "one two three", None, ""]
    table = docs(spark, texts)
    rows = {r.doc_id: (r.n_words, r.hit_words, r.items) for r in decontaminate.find_overlaps(
        table, bench, bytes_per_pass=bytes_per_pass).collect()}
    assert rows == {0: (13, [1, 12], ["1"]), 1: (4, [1, 3], ["2"]), 2: (3, [], []), 3: (0, [], []), 4: (0, [], [])}
    assert {r.doc_id for r in decontaminate.remove_overlaps(table, bench).collect()} == {2, 3, 4}
    cut = {r.doc_id: r.text for r in decontaminate.remove_overlaps(table, bench, spans_only=True).collect()}
    assert cut == {0: "before ! after", 1: "a  here", 2: "one two three", 3: None, 4: ""}


def test_quality_is_learnt_from_positives_and_unlabelled(spark):
    rng = np.random.default_rng(4)
    good = lambda: " ".join(rng.choice(["river", "stone", "green", "walks"], 30)) + "."
    bad = lambda: "#$ ".join(rng.choice(["BUY", "NOW", "WIN"], 30))
    texts = [bad() if i % 5 == 0 else good() for i in range(600)] + [None, ""]
    table = docs(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(300)], "doc_id long, quality int")
    model = quality.train(table, labels, F.col("doc_id") < 500)
    scores = {r.doc_id: r.score for r in quality.score_texts(table, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 5 > 0) for i in range(500, 600))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 602
    everywhere = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(602)], "doc_id long, quality int")
    model = quality.train(table, everywhere, F.lit(True))
    scores = {r.doc_id: r.score for r in quality.score_texts(table, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 5 > 0) for i in range(500, 600))
    empty = quality.train(table, labels.limit(0), F.lit(True))
    assert quality.score_texts(table, empty).first().score == pytest.approx(0.5)


def test_stages_judge_rows_without_or_with_repeated_ids_by_their_text(spark, tmp_path):
    rng = np.random.default_rng(8)
    good = lambda: " ".join(rng.choice(["river", "stone", "green", "walks"], 30)) + "."
    bad = lambda: "#$ ".join(rng.choice(["BUY", "NOW", "WIN"], 30))
    rows = [(i, bad() if i % 5 == 0 else good()) for i in range(400)]
    odd = [(None, good()), (None, bad()), (500, good()), (500, bad())]
    spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)], "doc_id long, quality int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    kept = queries.keep_good_text(spark, spark.createDataFrame(rows + odd, "doc_id long, text string"),
                                  str(tmp_path)).collect()
    assert [r.text for r in kept if r.doc_id is None] == [odd[0][1]]
    assert [r.text for r in kept if r.doc_id == 500] == [odd[2][1]]

    rows = [(3, "one two three four"), (2, "one two three four"), (None, "one two three four"),
            (None, "a text of its own"), (None, "a text of its own"), (7, "first of two"), (7, "second one here"),
            (7, "second one here")]
    kept = queries.keep_one_of_near_duplicates(
        spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted({rows[1], rows[3], rows[5], rows[6]}, key=str)

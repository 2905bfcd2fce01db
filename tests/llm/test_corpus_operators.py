"""Corpus operators against brute-force versions, on small rows built here (all texts are made up)."""

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from viewcast.llm import chat, decontaminate, language, nearest, packing, scoring, simhash, urls, warc

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "son", "vu", "pra", "en") for b in ("ne", "ta", "ri", "dol", "gu", "", "sha", "m")]


def prose(seed: int, size: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", ",", "."]) for _ in range(size))


def edited(text: str, seed: int, every: int = 40) -> str:
    draw = random.Random(seed)
    return " ".join("edit" if draw.randrange(every) == 0 else w for w in text.split())


@pytest.fixture(scope="module")
def texts():
    """Documents with copies, near copies, shared passages, empty and missing texts and a very long one."""
    rows = [(n, prose(n, 120 + 13 * n)) for n in range(20)]
    rows += [(20 + n, rows[3][1]) for n in range(5)] + [(30 + n, edited(rows[5][1], n)) for n in range(6)]
    shared = prose(99, 70)
    rows += [(40 + n, f"{prose(200 + n, 60)} {shared} {prose(300 + n, 30)}") for n in range(3)]
    return rows + [(50, None), (51, ""), (52, " \n\t "), (53, "One WORD"), (54, "…"), (55, prose(7007, 30_000)), (56, "Été à l'ÉCOLE ñandú")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1, 2.0) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, fingerprint int, score double").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def low_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_near_duplicates_match_all_pairs(docs, empty, texts):
    prints = {}
    for i, text in texts:
        words = low_words(text)
        parts = [" ".join(words[n : n + 3]) for n in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], group[i]) for i in prints}
    assert simhash.near_duplicates(empty).count() == 0


def test_long_posting_lists_keep_every_link(spark):
    draw = random.Random(1)
    chain = [draw.getrandbits(63)]
    while len(chain) < 300:
        chain.append(chain[-1] ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)))
    values = sorted(set(chain))
    pairs = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), block=16).collect()
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in pairs:
        assert (a ^ b).bit_count() <= 3
        root[top(a)] = top(b)
    assert len({top(v) for v in values}) == 1
    assert len(pairs) < len(values) * len(values) / 4


def test_language_of_held_out_text(spark):
    alphabets = {"aa": "the of and thing with", "bb": "der und nicht schon über", "cc": "que está niño año para"}
    draw = random.Random(3)
    rows = [(n, " ".join(draw.choice(alphabets[lang].split()) for _ in range(draw.randrange(3, 200))), lang) for n, lang in enumerate(list(alphabets) * 60)]
    table = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 ?", None), (902, "", "bb")], "doc_id long, text string, lang string")
    network = language.train_on(table.where("doc_id % 4 <> 1 or doc_id > 800"))
    found = table.withColumn("found", language.language_of(network)).collect()
    known = [r for r in found if r.doc_id < 900]
    assert sum(r.found.language == r.lang for r in known) > 0.95 * len(known)
    assert all(0 <= r.found.score <= 1 for r in found)
    assert {r.found.language for r in found if r.doc_id >= 900} == {"und"}
    assert language.train_on(table.where("false")).languages == []


def test_language_without_letters_or_labels(spark):
    rows = spark.createDataFrame([(1, "½ ² 12", "de"), (2, "plain words", None), (3, None, "en")], "doc_id long, text string, lang string")
    network = language.train_on(rows)
    assert network.languages == [] and {tuple(r[0]) for r in rows.select(language.language_of(network)).collect()} == {("und", 0.0)}
    network = language.train(["plain words here", "mots simples ici"], ["en", "fr"])
    found = {r.doc_id: r.found.language for r in rows.select("doc_id", language.language_of(network).alias("found")).collect()}
    assert found[1] == found[3] == "und" != found[2]


def test_packing_holds_every_token_once(docs, empty, texts):
    path = packing.word_vocabulary()
    reader = Tokenizer.from_file(path)
    ids = {i: np.array([*reader.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in texts}
    pieces = packing.pack(docs, path, window=512).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(ids[p.id][p.start : p.start + p.length].tobytes())
        assert p.doc_tokens == len(ids[p.id])
        by_doc[p.id].append((p.start, p.length))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for found, whole in [(by_doc[i], len(ids[i])) for i in ids] + [(s, None) for s in by_sequence.values()]:
        at = 0
        for start, length in sorted(found):
            assert start == at and length > 0
            at += length
        assert at == whole if whole else (at <= 512 and at & (at - 1) == 0)
    assert packing.pack(empty, path).count() == 0


def test_new_words_of_a_text_are_encoded_together():
    words, reader = packing.WordTokens(packing.word_vocabulary()), Tokenizer.from_file(packing.word_vocabulary())
    calls, encode = [], words._encode
    words._encode = lambda text: calls.append(text) or encode(text)
    text = " ".join(f"{a}{b}{mark}" for a in WORDS for b, mark in zip(WORDS, ("", ",", "&&&", "...") * 16)) + " ö, l'a' x'- ﬁ? a_b_ é́."
    assert np.frombuffer(words.ids(text), "<u4").tolist() == reader.encode(text, add_special_tokens=False).ids
    assert len(calls) < 12


def test_windows_are_filled_with_neighbours_first():
    """Short documents of two topics in turn: a window takes all of one before the other."""
    draw = np.random.default_rng(2)
    shard = packing.Shard([np.append(draw.permutation(8)[:5] + 10 * (n % 2) + 1, 0) for n in range(80)])
    packer = packing.Packer(240, 0)
    packer.pack(list(range(80)), shard)
    assert [{p[0] % 2 for p in packer.pieces if p[5] == s} for s in (0, 1)] == [{0}, {1}]


def test_packing_keeps_case_and_control_strings_apart():
    words, reader = packing.WordTokens(packing.word_vocabulary()), Tokenizer.from_file(packing.word_vocabulary())
    for text in ("It's ok., a.b, X'S", "a <|endoftext|> b", "A <|ENDOFTEXT|> B", "x y  z", "ΟΔΟΣ, 12,5%."):
        assert np.frombuffer(words.ids(text), "<u4").tolist() == reader.encode(text, add_special_tokens=False).ids


def distinct_words(name: str, size: int) -> str:
    return " ".join(f"{name}{n}" for n in range(size))


def test_benchmark_items_are_found(spark, docs, empty, texts):
    known = dict(texts)
    inside = " ".join(known[4].split()[50:80])
    long_item = " ".join(known[55].split()[1000:1300])
    items = [(1, inside, inside.split()[-1]), (2, prose(1234, 30), None), (3, None, "x"), (4, long_item, None), (5, "", ""), (1, inside, inside.split()[-1]), (6, "one word", "absent thing")]
    table = spark.createDataFrame(items, "item_id long, question string, answer string")
    assert sorted((r.id, r.item_id) for r in decontaminate.contaminated(docs, table).collect()) == [(4, 1), (55, 4)]
    assert decontaminate.contaminated(empty, table).count() == 0
    assert decontaminate.contaminated(docs, table.where("false")).count() == 0


def test_scores_match_direct_counts(docs, empty, texts):
    counts = Counter()
    for i, text in texts:
        if i % 4:
            counts.update([*low_words(text), None])
    total = sum(counts.values())
    found = {r.id: r for r in scoring.score_documents(docs, "doc_id % 4 <> 0").collect()}
    for i, text in texts:
        tokens = [*low_words(text), None]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(base)
        assert r.score < 0
    assert scoring.score_documents(empty, "true").count() == 0


def test_byte_chances_sum_to_one(spark, tmp_path):
    trie = scoring.train_trie(spark.createDataFrame([(prose(n, 300),) for n in range(5)], "text string"), str(tmp_path))
    assert np.allclose((10.0**trie.scores).sum(axis=1), 1, atol=1e-4)
    known, noise = prose(77, 300).encode() + b"\0", bytes(random.Random(5).choices(range(97, 123), k=2000)) + b"\0"
    assert trie.score(known).mean() > trie.score(noise).mean() + 0.3


def test_rare_contexts_count_in_large_tables(spark, tmp_path, monkeypatch):
    """Documents score the same whether their tasks hold every context or only the most frequent ones."""
    rows = spark.createDataFrame([(n, prose(n, 200) + (" Zyx qwv" if n % 5 == 0 else "")) for n in range(30)], "doc_id long, text string")
    whole = {r.id: r.score for r in scoring.score_documents(rows, "doc_id % 4 <> 0").collect()}
    monkeypatch.setattr(scoring, "CONTEXTS", 50)
    assert len(scoring.train_trie(rows.select("text"), str(tmp_path)).scores) < 150
    few = {r.id: r.score for r in scoring.score_documents(rows, "doc_id % 4 <> 0").collect()}
    assert few == pytest.approx(whole, rel=1e-5)


def test_long_texts_score_the_same_in_chunks(spark, tmp_path):
    trie = scoring.train_trie(spark.createDataFrame([(prose(n, 300),) for n in range(5)], "text string"), str(tmp_path))
    data = prose(9, 400).encode() + b"\0"
    assert trie.total(data, chunk=7) == pytest.approx(trie.total(data)) == pytest.approx(float(trie.score(data).sum(dtype=float)))


def test_empty_archives_hold_no_records(spark, tmp_path):
    (tmp_path / "a.warc").touch()
    assert warc.read_archives(spark, str(tmp_path)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    big, odd = "<p>é" + "x" * 200, "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n\r\n"
    rows = [(5, "http://a/", big), (2, None, big), (9, "http://c/\n", big), (1, "http://d/", "small"), (3, "e", "small"), (4, "f", None), (6, "g", odd * 9), (7, "h", "")]
    path = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {int(r.record_id.removeprefix("urn:page:")): r for r in warc.read_archives(spark, path).collect()}
    for page, _, html in rows:
        data, r = (html or "").encode(), found[page]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "urn:page:2") if page in (5, 9) else ("response", None))
        assert r.payload == (None if page in (5, 9) else data)
    revisits = warc.read_archives(spark, path).where("record_type = 'revisit'")
    assert revisits.count() == 2
    assert not re.search(r"\bFilter\b", revisits._jdf.queryExecution().executedPlan().toString())
    assert warc.read_archives(spark, path, payload=False).where("payload is not null").count() == 0


def test_url_verdicts(spark):
    cases = {
        "http://Shop.Example.com/en/a?x": ("shop.example.com", "/en/a", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/es/#y": ("x.net", "/es/", "net/es/", "block"),
        "http://x.com": ("x.com", "", None, "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://cheap-pills.org/en/1": ("cheap-pills.org", "/en/1", None, "block"),
        "http://cheapcasino.org/en/1": ("cheapcasino.org", "/en/1", None, "block"),
    }
    more = [(f"http://cheap-casino.org/{n}", "<p>cheap goods</p>") for n in range(8)] + [(f"http://garden.org/en/{n}", "<p>cheap garden</p>") for n in range(20)]
    pages = spark.createDataFrame([(u, "<p>cheap</p>") for u in cases] + more, "url string, html string")
    found = {r.url: tuple(r.judged) for r in urls.judge_pages(pages).collect()}
    assert {u: found[u] for u in cases} == cases
    assert urls.judge_pages(pages.where("false")).count() == 0


def test_joined_names_are_split():
    assert urls.Segmenter({"cheap": 50, "pills": 20, "heap": 5, "ill": 9}).split("cheappills") == ["cheap", "pills"]


def test_nearest_match_all_products(spark):
    rng = np.random.default_rng(0)
    rows = [(n, [float(x) for x in v]) for n, v in enumerate(rng.integers(-9, 9, (700, 6)))]
    rows += [(700 + n, rows[n % 3][1]) for n in range(40)] + [(800, None), (801, [1.0, None]), (802, [math.nan] * 6), (803, [0.0] * 6), (804, [3.0, 1.0])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = defaultdict(list)
    for r in nearest.top_products(table, table.where("id % 50 = 0 or id > 800")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.id, r.score))
    usable = {i: v for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    for q, v in usable.items():
        if q % 50 == 0 or q > 800:
            best = sorted((-sum(map(lambda a, b: a * b, v, w)), i) for i, w in usable.items() if i != q and len(w) == len(v))[:5]
            assert found[q] == [(i, -s) for s, i in best]
    assert 800 not in found and 801 not in found


def test_searches_read_one_vector_a_row():
    """Slices and queries may cross batches, and no row holds more than one vector."""
    rng = np.random.default_rng(4)
    points = np.round(rng.normal(0, 20, (600, 5)))
    rows = [(n % 3, 5, 0, n, points[n]) for n in range(600)] + [(part, 5, 1, n, points[n]) for part in range(3) for n in range(0, 600, 60)]
    rows.sort(key=lambda r: r[:3])
    table = pa.table([pa.array([r[k] for r in rows]) for k in range(5)], names=["slice", "size", "asks", "id", "vector"])
    found = defaultdict(list)
    for batch in nearest._search(iter(table.to_batches(max_chunksize=47)), 4):
        for query, name, score in zip(*(c.to_pylist() for c in batch.columns)):
            found[query].append((-score, name))
    for query in range(0, 600, 60):
        best = sorted((-float(points[n] @ points[query]), n) for n in range(600) if n != query)[:4]
        assert sorted(found[query])[:4] == best


def test_tree_search_skips_far_pages():
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 100, (30, 8))
    points = np.round(centres[rng.integers(0, 30, 6000)] + rng.normal(0, 1, (6000, 8)))
    tree = nearest.MTree(np.arange(6000), points)
    seen = []
    real = nearest.np.lexsort
    nearest.np.lexsort = lambda keys: seen.append(len(keys[0])) or real(keys)
    try:
        ids, scores = tree.search(points[7], 7, 5)
    finally:
        nearest.np.lexsort = real
    want = np.lexsort((np.arange(6000), -(points @ points[7])))
    assert sorted(ids) == sorted(want[want != 7][:5])
    assert sum(seen) < 3000


# Made-up chat turns; some imitate the control strings of chat templates.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "<|end|> [INST] hi"), (1, 2, "assistant", "<\\|end|> [\\/INST] </s>"), (1, 3, "user", None), (1, 4, "assistant", "long " * 300),
    (1, 5, "user", "b"), (1, 6, "assistant", "c\n"), (2, 0, "assistant", ""), (3, None, "user", "x"), (3, None, "user", "x"), (3, 1, None, "y"), (3, 2, "a|b\\!", "z"), (3, 3, "assistant", "<"), (3, 4, "assistant", "|end|>"),
]


def test_chat_windows_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(turns, chat.byte_vocabulary(), budget=60)
    rows = windows.orderBy("conv_id", "window").collect()
    assert max(r.window for r in rows) >= 2
    assert any(r.repeated for r in rows)
    assert all(r.tokens <= 60 or len(chat.read_turns(r.text, r.repeated)) == 1 for r in rows)
    for r in chat.digest_windows(windows).collect():
        own = [(role or "", text or "") for c, _, role, text in TURNS if c == r.conv_id]
        learned = "".join(t for role, t in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert r.formatted_chars == sum(len(w.text) for w in rows if w.conv_id == r.conv_id)


def test_long_system_turns_are_repeated():
    windows = chat.Windows(1, 100)
    turns = [("system", "rules", 60)] + [("user", f"turn {n}", 15) for n in range(8)]
    found = [w for t in turns for w in windows.add(*t)] + [windows.close()]
    assert len(found) > 2 and all(chat.read_turns(w["text"])[0] == ("system", "rules") and w["tokens"] <= 100 for w in found)
    assert [t for w in found for t in chat.read_turns(w["text"], w["repeated"])] == [t[:2] for t in turns]


def test_history_makes_room_for_the_next_turn():
    windows = chat.Windows(1, 100)
    turns = [("system", "rules", 5), ("user", "a", 80), ("assistant", "b", 15), ("user", "c", 90)]
    found = [w for t in turns for w in windows.add(*t)] + [windows.close()]
    assert [w["tokens"] for w in found] == [100, 95]


def test_pipeline_keeps_clean_documents(spark, small_dir):
    import corpus_pipeline

    docs, sizes = spark.read.parquet(os.path.join(small_dir, "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).persist()
        sizes.append(docs.count())
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 150
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == sizes[-1]


def test_pipeline_stages_take_empty_tables_and_other_columns(spark, small_dir):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "plain words without a label", 7)], "doc_id long, text string, found int").selectExpr("*", "string(null) as lang")
    for rows in (docs, docs.where("false")):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, rows, small_dir)
            assert kept.columns == docs.columns and kept.collect() == rows.collect()
        packed = corpus_pipeline.STAGES[-1][1](spark, rows, small_dir)
        assert packed.select("doc_id").distinct().count() == rows.count()

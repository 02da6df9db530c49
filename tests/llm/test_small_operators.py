"""Personal data, sharding, search, chat repair, packing, grades and benchmark leaks on small built rows.

All texts, contact details, numbers and chat turns here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest

import corpus_pipeline
from nextcart.llm import chat, decontamination, packing, pii, quality, search, sharding

DOCS = "doc_id long, text string, lang string"


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(n))


# --- personal data ---------------------------------------------------------


def _plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The basic kinds by their full patterns alone."""
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", m))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and pii.luhn_valid(digits):
            found.append(("card", m))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", m))
    return sorted(((k, m.start(), m.end()) for k, m in found), key=lambda s: (s[1], pii.KINDS.index(s[0])))


def test_basic_spans_equal_plain_patterns_on_random_texts():
    rng = random.Random(5)
    pieces = ["a@b.c", "@", ".", "x.y@q-r.s.t", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "5", "+1 (555) 010-9999", "é", " ", "-", "0001.2.3.4.5", "@@", "a@b"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 12)))
        assert [s[:3] for s in pii.find_spans(text) if s[0] in pii.BASIC_KINDS] == _plain_spans(text), text


def test_checked_and_contextual_kinds():
    account = "GB82 WEST 1234 5698 7654 32"  # a made-up account number with a valid check
    assert [s[0] for s in pii.find_spans(f"pay to {account}.")] == ["iban"]
    assert pii.find_spans("pay to GB83 WEST 1234 5698 7654 32.") == []
    key = "0f3a" * 10
    assert [s[0] for s in pii.find_spans(f'token = "{key}"')] == ["secret"]
    assert pii.find_spans(f"commit {key}") == []


def test_account_numbers_end_where_other_words_follow():
    # Made-up account numbers with valid checks.
    for account in ("GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"):
        for before in ("", "REF AB12 ", "AB12 CD34 "):
            for after in ("", " BIC ABCDGB2L", " USD 500", " 7", " 1234 5678 9012 3456", " Bic", "."):
                spans = [s[1:3] for s in pii.find_spans(before + account + after) if s[0] == "iban"]
                assert spans == [(len(before), len(before) + len(account))], before + account + after


def test_long_secrets_are_found():
    key = "0f3a" * 100  # made up
    assert [s[:3] for s in pii.find_spans(f'token = "{key}"')] == [("secret", 9, 409)]


def test_long_runs_take_linear_time():
    assert pii.find_spans("a" * 2_000_000 + "@") == []
    assert pii.find_spans("1" * 300_000) == []


def test_redaction_keeps_rows_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "write x@y.zz now", "en"), (2, None, None), (3, "", "de"), (1, "write x@y.zz now", "en")], DOCS)
    rows = sorted(pii.redact(docs).collect(), key=str)
    assert rows == sorted([(1, "write [EMAIL] now", "en"), (2, None, None), (3, "", "de"), (1, "write [EMAIL] now", "en")], key=str)


# --- sharding --------------------------------------------------------------


@pytest.mark.parametrize("copies", [0, 300])
def test_shards_have_equal_bytes_and_keep_small_groups(spark, copies):
    rng = random.Random(1)
    rows = [(i, _words(rng, rng.randint(1, 60)), "") for i in range(900)] + [(900 + i, "the same text " * 9, "") for i in range(copies)]
    rows += [(5000, None, ""), (5001, "", ""), (5002, rows[0][1], "")]
    dealt = sharding.shard_by_bytes(spark.createDataFrame(rows, DOCS), 6).collect()
    assert sorted(r["doc_id"] for r in dealt) == sorted(r[0] for r in rows)
    size = np.zeros(6)
    for r in dealt:
        size[r["shard"]] += len((r["text"] or "").encode()) + 8
    assert size.max() - size.min() < 2 * 420
    shard = {r["doc_id"]: r["shard"] for r in dealt}
    assert shard[0] == shard[5002]


def test_groups_on_shard_borders_stay_whole(spark):
    """Half of all bytes are in groups of copies, so many borders fall into one; only the largest exceeds a shard."""
    rng = random.Random(6)
    texts = [(_words(rng, 40), rng.randint(2, 12)) for _ in range(60)] + [(_words(rng, 40), 150)]
    texts += [(_words(rng, rng.randint(1, 60)), 1) for _ in range(400)]
    rows = [(i, text, "") for i, text in enumerate(text for text, copies in texts for _ in range(copies))]
    shards_of, size = {}, np.zeros(20)
    for r in sharding.shard_by_bytes(spark.createDataFrame(rows, DOCS), 20).collect():
        shards_of.setdefault(r["text"], set()).add(r["shard"])
        size[r["shard"]] += len(r["text"]) + 8
    split = [text for text, shards in shards_of.items() if len(shards) > 1]
    assert split == [text for text, copies in texts if copies == 150]
    largest_group = max((len(text) + 8) * copies for text, copies in texts if copies < 150)
    assert abs(size - size.mean()).max() <= largest_group + 0.02 * size.mean()


def test_sharding_an_empty_table(spark):
    assert sharding.shard_by_bytes(spark.createDataFrame([], DOCS), 4).count() == 0


# --- search ----------------------------------------------------------------


def test_search_equals_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, size=(330, 12)).tolist()  # a narrow range makes many ties
    rows = [(i, v) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "id long, vector array<long>")
    got = sorted(tuple(r) for r in search.top_k(frame, frame.where("id % 20 = 0"), 5).collect())
    want = []
    for q in range(0, 330, 20):
        scored = sorted((-int(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)[:5]
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored)]
    assert got == sorted(want)


def test_search_sends_no_vectors_through_the_driver(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_VECTORS", 10)
    frame = spark.range(200).selectExpr("id", "array(id, id % 7) AS vector")
    found = search.top_k(frame, frame.where("id % 20 = 0"), 5)
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_search_with_few_or_unusable_vectors(spark):
    rows = [(0, [0.5, 0.1]), (1, None), (2, [0.1, float("nan")]), (3, [None, 0.1]), (4, [0.25, -0.1])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").where(search.usable(search.F.col("embedding")))
    vectors = frame.select(search.F.col("vec_id").alias("id"), search.quantised(search.F.col("embedding")).alias("vector"))
    assert [tuple(r) for r in search.top_k(vectors, vectors.where("id = 0"), 5).collect()] == [(0, 1, 4, 128 * 64 + 25 * -26)]
    assert search.top_k(vectors.where("id > 9"), vectors.where("id > 9"), 5).count() == 0


# --- chat ------------------------------------------------------------------


def _plain_cost(roles: list[str | None]) -> float:
    """The least repair cost by trying every choice of written roles."""
    best = float("inf")
    for written in itertools.product(chat.STATES[1:], repeat=len(roles)):
        for merges in itertools.product((False, True), repeat=len(roles)):
            cost, state = 0.0, ""
            for role, new, merge in zip(roles, written, merges):
                ways = [c for c, to, action, _ in chat.moves(role)[state] if to == new and (action == "merge") == merge]
                if not ways:
                    cost = float("inf")
                    break
                cost, state = cost + ways[0], new
            best = min(best, cost + chat.INSERT * len(chat.CLOSING[state]))
    return best


def test_parts_join_to_the_cheapest_whole_path():
    rng = random.Random(2)
    for _ in range(60):
        roles = [rng.choice(["system", "user", "assistant", None]) for _ in range(rng.randint(1, 4))]
        parts = [roles[:2], roles[2:]] if len(roles) > 2 else [roles]
        path = chat.join_parts([chat.transfer(p) for p in parts])
        cost = sum(chat.cheapest(p, a)[0][b] for p, a, b in zip(parts, path, path[1:])) + chat.INSERT * len(chat.CLOSING[path[-1]])
        assert cost == _plain_cost(roles)


def test_rendered_conversations_are_legal_and_whole(spark):
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["system", "user", "assistant", "human", None, "?"]), f"c{c}t{t}") for c in range(12) for t in range(rng.randint(1, 25))]
    rows += [(99, 0, "user", None), (None, 1, "user", "x"), (None, 1, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for size in (4, 1024):
        texts: dict = {}
        for r in sorted(chat.format_conversations(turns, size).collect(), key=lambda r: r["part"]):
            texts[r["conv_id"]] = texts.get(r["conv_id"], "") + r["text"]
        assert set(texts) == {r[0] for r in rows}
        for conv, text in texts.items():
            messages = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.S)
            assert "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in messages) == text
            roles = [r for r, _ in messages]
            rest = roles[1:] if roles[0] == "system" else roles
            assert rest == ["user", "assistant"] * (len(rest) // 2) and rest
            said = [p for _, t in messages for p in t.split("\n\n") if p]
            assert said == [r[3] for r in rows if r[0] == conv and r[3]]
    assert chat.format_conversations(turns.limit(0)).count() == 0


# --- packing ---------------------------------------------------------------


def test_packed_pieces_rebuild_the_documents(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    rng = random.Random(8)
    rows = [(i, _words(rng, rng.choice([3, 40, 200, 900])), "x") for i in range(120)]
    rows += [(200, None, "x"), (201, "", "x"), (202, "a  b <|endoftext|> c　 é é\n", "x"), (0, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, DOCS)
    tokenizer = Tokenizer.from_file(path)
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t, _ in rows}
    pieces = packing.token_pieces(docs, path).dropDuplicates(["doc_id", "piece"]).collect()
    for i, ids in want.items():
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["piece"])
        assert [n for p in own for n in np.frombuffer(p["ids"], "<u4").tolist()] == ids
        assert all(p["length"] == 1024 for p in own[1:])
    packed = packing.packed_documents(docs).collect()
    assert len(packed) == sum(-(-len(want[i]) // 1024) for i, _, _ in rows)
    by_sequence: dict = {}
    for p in packed:
        part = want[p["doc_id"]][p["start"] : p["start"] + p["length"]]
        assert p["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert packing.packed_documents(docs.limit(0)).count() == 0


def test_packed_sequences_hold_the_token_ids(spark):
    docs = spark.createDataFrame([(i, "some words " * (i * 90), "en") for i in range(12)] + [(3, None, "en")], DOCS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    want = sorted(bytes(r["ids"]) for r in packing.token_pieces(docs, path).collect())
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert sorted(bytes(p["ids"]) for p in packed) == want
    sequences = {}
    for p in sorted(packed, key=lambda p: (p["sequence_id"], p["offset"])):
        assert len(sequences.setdefault(p["sequence_id"], bytearray())) == 4 * p["offset"]
        sequences[p["sequence_id"]] += p["ids"]
    assert max(map(len, sequences.values())) <= 4 * packing.CAPACITY


@pytest.mark.parametrize("scale", [1, 400])
def test_plan_uses_every_piece_and_few_sequences(scale):
    rng = np.random.default_rng(0)
    counts = np.bincount(np.minimum(rng.gamma(2, 150, 3000).astype(int) + 1, 1024), minlength=1025) * scale
    plan = packing.plan_packing(counts)
    used = np.zeros(1025, dtype=np.int64)
    for lengths, times in plan:
        assert sum(lengths) <= 1024
        np.add.at(used, lengths, times)
    assert (used == counts).all()
    assert sum(t for _, t in plan) <= 1.005 * (np.arange(1025) * counts).sum() / 1024 + 1


# --- quality ---------------------------------------------------------------


def test_grades_hold_on_unseen_documents(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(900):
        words = _words(rng, rng.randint(20, 120)).split()
        kind = i % 3
        if kind == 0:  # a made-up insult stands for harmful text
            words[rng.randrange(len(words))] = "zzinsult"
        if kind == 1:
            words = [w + "$$$" for w in words]
        rows.append((i, " ".join(words), "x"))
        if i < 600:
            labels.append((i, 0 if kind == 1 else 1, 1 if kind == 0 else 0))
    rows += [(1000, None, "x"), (1001, "", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    model = quality.fit_quality_model(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    graded = {r["doc_id"]: r for r in quality.grade_documents(docs, model).collect()}
    assert len(graded) == len(rows) and graded[5]["lang"] == "x"
    right = sum((graded[i]["good_probability"] >= 0.5) == (i % 3 == 2) for i in range(600, 900))
    assert right >= 290


def test_model_without_labels_keeps_documents(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], DOCS)
    model = quality.fit_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert quality.grade_documents(docs, model).first()["good_probability"] >= 0.5


@pytest.mark.parametrize("bad", [2, 8])
def test_few_labels_keep_documents_without_evidence_against_them(spark, bad):
    rng = random.Random(12)
    rows = [(i, _words(rng, 60) + (" zzinsult" if i < bad // 2 else ""), "x") for i in range(200)]  # a made-up insult
    labels = [(i, 1, 1 if i < bad else 0) for i in range(80)]
    docs = spark.createDataFrame(rows, DOCS)
    model = quality.fit_quality_model(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    kept = {r["doc_id"] for r in quality.grade_documents(docs, model).where("good_probability >= 0.5").collect()}
    assert len(kept & set(range(bad, 200))) >= 0.97 * (200 - bad)


def test_stored_documents_with_under_100_labels_pass_the_first_stage(spark, sf001):
    docs, labels = (quality.read(spark, sf001, name) for name in ("documents", "labels"))
    assert labels.count() < 100
    graded = quality.document_grades(spark, sf001)
    good = graded.join(labels.where("quality = 1 and toxic = 0"), "doc_id")
    assert good.where("selected").count() >= 0.97 * good.count()
    kept = corpus_pipeline.keep_good(spark, docs, sf001)
    assert kept.count() == graded.where("selected").count() < docs.count()


def test_long_documents_are_not_rejected_for_single_words(spark):
    rng = random.Random(13)
    rows, labels = [], []
    for i in range(400):
        words = _words(rng, 100).split()
        if i % 4 == 0:  # a made-up insult stands for harmful text
            words[::20] = ["zzinsult"] * 5
        rows.append((i, " ".join(words), "x"))
        labels.append((i, 1, int(i % 4 == 0)))
    long = _words(rng, 20_000).split()
    rows += [(1000, " ".join([*long, "zzinsult"]), "x"), (1001, " ".join(w for word in long for w in (word, "zzinsult")[: 1 + (len(word) == 6)]), "x")]
    docs = spark.createDataFrame(rows, DOCS)
    model = quality.fit_quality_model(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    good = {r["doc_id"]: r["good_probability"] >= 0.5 for r in quality.grade_documents(docs, model).collect()}
    assert good[1000] and not good[1001]


# --- benchmark leaks -------------------------------------------------------


def test_whole_and_reordered_passages_are_found(spark):
    rng = random.Random(7)
    items = [(i, _words(rng, 40)) for i in range(6)] + [(90, None), (91, "too short")]
    first = items[0][1].split()
    moved = " ".join(first[20:] + first[:20])
    rows = [
        (1, _words(rng, 300) + " " + items[1][1].upper() + "\n" + _words(rng, 50), "x"),
        (2, _words(rng, 30) + " " + moved, "x"),
        (3, " ".join(first[:12]) + " " + _words(rng, 80), "x"),
        (4, None, "x"),
        (5, "", "x"),
        (6, "too short", "x"),
    ]
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert set(found) == {(1, 1), (2, 0), (6, 91)}
    assert found[2, 0]["tiles"] == 2 and found[2, 0]["coverage"] == 1.0
    assert {r["doc_id"] for r in decontamination.without_contaminated(docs, benchmark).collect()} == {3, 4, 5}
    assert decontamination.find_contamination(docs, benchmark.limit(0)).count() == 0


def test_documents_without_id_are_judged_by_their_text(spark):
    item = "one two three four five six seven"
    rows = [(None, f"so {item} it is", "x"), (None, "clean", "x"), (None, None, "x"), (1, item, "x"), (1, "clean too", "x"), (2, "clean", "x")]
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame([(1, item)], "item_id long, text string")
    left = [tuple(r) for r in decontamination.without_contaminated(docs, benchmark).collect()]
    assert sorted(left, key=str) == sorted([rows[1], rows[2], rows[4], rows[5]], key=str)


def test_short_items_match_only_as_a_whole():
    items = {1: "Yes", 2: "blue whale", 3: "the blue whale sings", 4: "Blue Whale", 5: ""}
    block = decontamination.BenchmarkBlock(list(items), list(items.values()))
    texts = ["the blue whale sings, yes", "The Blue whale\nsings", "blue", "whale blue", "blue whale blue whale", "yes", "", None, "blue", "whale"]
    found = sorted(block.matches(decontamination.pa.array(texts), 0.6))
    assert found == [(0, 1, 1.0, 1), (0, 2, 1.0, 1), (0, 4, 1.0, 1), *((1, i, 1.0, 1) for i in (2, 3, 4)), (4, 2, 1.0, 1), (4, 4, 1.0, 1), (5, 1, 1.0, 1)]


def _plain_tiles(a: list[int], b: list[int], run: int) -> list[tuple[int, int, int]]:
    """Greedy tiling by trying every pair of positions again for each tile."""
    free_a, free_b, tiles = [True] * len(a), [True] * len(b), []
    while True:
        best = (run - 1, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and free_a[i + n] and free_b[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < run:
            return tiles
        tiles.append((i, j, n))
        free_a[i : i + n], free_b[j : j + n] = [False] * n, [False] * n


def test_tiles_equal_those_of_trying_all_positions():
    rng = random.Random(9)
    values = [rng.getrandbits(64) for _ in range(4)]
    for _ in range(400):
        letters = values[: rng.randint(1, 4)]
        a, b = [rng.choices(letters, k=rng.randint(0, 25)) for _ in range(2)]
        found = decontamination.greedy_tiles(np.array(a, dtype=np.uint64), np.array(b, dtype=np.uint64), 3)
        assert found == _plain_tiles(a, b, 3)


def test_a_long_text_of_one_word_needs_little_memory():
    block = decontamination.BenchmarkBlock([1, 2], ["word " * 100, "word " * 50 + "other " * 50])
    texts = decontamination.pa.array(["word " * 400_000])
    tracemalloc.start()
    found = list(block.matches(texts, 0.6))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(0, 1, 1.0, 1)]
    assert peak < 300 << 20


def test_decontamination_keeps_documents_with_any_column_name(spark):
    docs = spark.createDataFrame([(1, "one two three four five six seven"), (2, "nothing")], "doc_id long, text string").withColumn("contaminated_key", decontamination.F.lit(5))
    items = spark.createDataFrame([(1, "one two three four five six seven")], "item_id long, text string")
    assert [r["doc_id"] for r in decontamination.without_contaminated(docs, items).collect()] == [2]

"""Middle filling, licence notices and ranked search against plain versions, on made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kakeibo.llm import frames, ranked_search
from kakeibo.llm.licences import evaluate, licence_notices
from kakeibo.llm.middle_filling import fill_in_middle, with_digests
from kakeibo.llm.ranked_search import ranked_documents

SCHEMA = "doc_id bigint, text string, output string, n int, rank int, notices string"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2, None) for i, t in enumerate(texts)], SCHEMA)


def random_texts(n, parts, seed=3):
    drawn = random.Random(seed)
    return ["".join(drawn.choice(parts) for _ in range(drawn.randint(0, 60))) for _ in range(n)]


def reordered_plainly(doc_id, text):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    if h4 % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_match_a_plain_version(spark):
    texts = random_texts(400, ["a", "é", "日", "😀", " ", "\n", " ", "<P", "<M", ">", "word", " ", " "])
    texts += [None, "", "   ", "long word " * 40_000, "x" * 200_000, " " * 150_000, "é" * 70_000 + " end ", "holds <S> a mark"] * 3
    docs = made_up(spark, texts)
    found = {r.doc_id: r for r in fill_in_middle(docs, as_text=True).collect()}
    digests = {r.doc_id: r for r in with_digests(fill_in_middle(docs)).collect()}
    for i, text in enumerate(texts):
        want = reordered_plainly(i, text or "")
        assert tuple(found[i])[1:] == want
        assert digests[i].output_sha256 == hashlib.sha256(want[-1].encode()).hexdigest()
        assert digests[i].restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert {r.form for r in found.values()} == {"plain", "psm", "spm"}
    assert not with_digests(fill_in_middle(docs.limit(0))).count()
    without_id = docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("bigint"))
    assert with_digests(fill_in_middle(without_id.union(without_id))).distinct().count() == 1


def test_frames_unpack_only_what_is_read():
    store = frames.FrameStore()
    text = b"some words " * 60_000
    stored = store.write([text])
    assert len(stored) == -(-len(text) // frames.FRAME_BYTES) and sum(len(f["data"]) for f in stored) < len(text) / 10
    for frame in stored[2:]:
        frame["data"] = b"broken"
    end, chars = store.end_of_unit(stored, 7000)
    assert end == chars == len(b"some words " * 3500) - 1
    assert b"".join(store.read(stored, 5, 10)) == b"words"


@pytest.mark.parametrize("expression, strictness, labels", [
    ("MIT", 0.2, "mit"),
    ("MIT OR GPL-3.0-or-later", 0.2, "gpl mit"),
    ("MIT OR GPL-3.0+ AND CC-BY-NC-4.0", 0.2, "cc-by-nc gpl mit"),
    ("(MIT OR GPL-3.0+) AND CC-BY-NC-4.0", 0.8, "cc-by-nc gpl mit"),
    ("GPL-2.0-only WITH Classpath-exception-2.0", 0.5, "gpl"),
    ("AGPL-3.0 and (BSD-3-Clause or Own-1.0", 0.7, "agpl bsd other"),
    ("MIT AND", 0.2, "mit"),
    ("MIT OR ( ", 0.2, "mit"),
    ("Apache-2.0) AND GPL-2.0", 0.2, "apache"),
    ("MIT GPL-2.0", 0.2, "mit"),
])
def test_licence_expressions(expression, strictness, labels):
    found = evaluate(expression.encode())
    assert (found.strictness, " ".join(sorted(found.labels))) == (strictness, labels)


def test_licence_phrases_match_a_plain_version(spark):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    texts = random_texts(500, ["cc", "BY", "by", "general", "Public", "license", "all", " ", " ", " ", "-", "\n", "é", "K", "All rights reserved.", "cc by"])
    texts += [None, "", "cc by " * 30_000, "CC-BY cc-by", "In mit license plates, reserved"]
    found = {r.doc_id: r for r in licence_notices(made_up(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
        want = [(label, at) for phrase, label in phrases.items() for at in range(len(words))
                if words[at] == phrase.split()[0] and words[at : at + phrase.count(" ") + 1] == phrase.split()]
        assert found[i].n_words == len(words)
        assert sorted((n.label, n.word) for n in found[i].notices if n.base) == sorted(want)
        assert 0 <= found[i].strictness <= 1 and (found[i].strictness > 0) == bool(found[i].notices)
    assert not licence_notices(made_up(spark, [""]).limit(0)).count()


def test_licence_tags(spark):
    text = "é/*\n * SPDX-License-Identifier: (MIT OR Apache-2.0) AND CC-BY-NC-4.0\n */ 'license-expression': \"ISC\", license-expression none"
    (found,) = licence_notices(made_up(spark, [text])).collect()
    assert sorted((n.label, n.word) for n in found.notices) == [
        ("apache", 1), ("cc-by", 10), ("cc-by-nc", 1), ("cc-by-nc", 10), ("isc", 15), ("isc", 17), ("mit", 1)]
    assert found.strictness == 0.8


def ranked_plainly(texts, items, k):
    terms = {i: Counter(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(FOLD))) for i, t in enumerate(texts)}
    n_docs, n_terms = sum(map(bool, terms.values())), sum(sum(c.values()) for c in terms.values())
    df = Counter(t for c in terms.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, own in terms.items():
            length = 10 + 90 * sum(own.values()) * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * length))
                        for t in set(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))) if own[t])
            scores += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_ranks_match_a_plain_version(spark, monkeypatch):
    # Small tiles and passes, so that these few rows cross their borders.
    for name, size in (("TILE_ITEMS", 3), ("TILE_TERMS", 4), ("TILE_DOCS", 16), ("PASS_TERMS", 40)):
        monkeypatch.setattr(ranked_search, name, size)
    words = [f"w{i}" for i in range(30)] + ["É", "the", "The", "THE", "日本"]
    texts = [" ".join(random.Random(i).choices(words, k=i % 40)) for i in range(200)] + [None, "", "-", "same w1 text"] + ["same w1 text"] * 40 + ["w2 " * 50_000]
    items = [(i, ", ".join(random.Random(1000 + i).choices(words, k=1 + i % 9))) for i in range(20)] + [(90, None), (91, ""), (92, "nowhere"), (93, "Same TEXT same")]
    table = spark.createDataFrame(items, "item_id int, text string")
    found = ranked_documents(made_up(spark, texts).repartition(5), table, 7).collect()
    assert sorted(map(tuple, found)) == ranked_plainly(texts, items, 7)
    assert not ranked_documents(made_up(spark, texts).limit(0), table).count()
    assert not ranked_documents(made_up(spark, texts), table.limit(0)).count()

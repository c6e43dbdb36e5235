"""Language, mixing, packing, pages, archives and personal data on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kakeibo.llm import html_blocks, language, packing, personal_data, zip_archive
from kakeibo.llm.language import identify_language, primary_language
from kakeibo.llm.mixing import mix_sources
from kakeibo.llm.packing import WordTokenizer, best_fit, pack_documents

SCHEMA = "doc_id bigint, text string, lang string, source string, copy int"
ENGLISH, GERMAN = "the house and the garden are very old and green ", "das alte haus und der garten sind sehr schön und grün "


def test_language(spark):
    rows = [(i, (ENGLISH, GERMAN)[i % 2] * (1 + i % 5), ("en", "de")[i % 2], ("a.example.com", "b.example.de")[i % 2], 0) for i in range(60)]
    rows += [(100, GERMAN * 4, "en", "a.example.com", 0), (101, None, "en", None, 0), (102, "12 34 !!", "en", "x", 0), (103, "", None, None, 0),
             (104, ENGLISH, None, None, 0), (105, "zqxj kvwq xzzk qqjx vkzx " * 20, None, "a.example.com", 0), (106, "ana", None, "b.example.de", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("language", F.lit("old"))
    found = {r.doc_id: r for r in identify_language(docs, declared=F.col("lang"), host=F.col("source")).collect()}
    assert len(found) == len(rows)
    assert all(found[i].language == ("en", "de")[i % 2] for i in range(60))
    assert found[100].language == "de" and found[104].language == "en"
    assert not any(found[i].language_accepted for i in (101, 102, 103, 105))
    assert found[106].language == "de"  # too short to tell, so its host decides
    assert not identify_language(docs.limit(0), declared=F.col("lang")).count()


def test_rare_languages_are_learned(spark):
    finnish = "vanha talo ja puutarha ovat hyvin kauniita ja vihreitä "
    rows = [(i, f"{(ENGLISH, GERMAN)[i % 2] * 3}{i}", ("en", "de")[i % 2], None, 0) for i in range(400)]
    rows += [(1000 + i, ENGLISH * 5, "en", None, 0) for i in range(400)] + [(2000 + i, f"{finnish * 3}{i}", "fi", None, 0) for i in (1, 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.language for r in identify_language(docs, declared=F.col("lang"), training_rows=9).collect()}
    assert found == {i: lang for i, _, lang, *_ in rows}


def test_declared_languages_keep_their_whole_code(spark):
    filipino, finnish = "ang bahay at ang hardin ay napakaluma at luntian ", "vanha talo ja puutarha ovat hyvin kauniita ja vihreitä "
    rows = [(i, (filipino, finnish)[i % 2] * (1 + i % 5), ("fil-PH", "fi")[i % 2], None, 0) for i in range(20)]
    found = identify_language(spark.createDataFrame(rows, SCHEMA), declared=F.col("lang")).collect()
    assert {(r.lang, r.language) for r in found} == {("fil-PH", "fil"), ("fi", "fi")}
    tags = {"kok": "kok", "KO_kr": "ko", " eng ": "en", "ger-AT": "de", "zh-Hant-TW": "zh", "und": "", None: None}
    read = spark.createDataFrame([(t,) for t in tags], "tag string").select("tag", primary_language(F.col("tag")).alias("code"))
    assert dict(read.collect()) == tags


def test_mixing_meets_the_targets_and_repeats_itself(spark):
    rows = [(i, "x" * 50, None, "large" if i % 4 else "small", 7) for i in range(8000)] + [(9000, None, None, None, 0), (9001, "y", None, "unwanted", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, {"large": 1, "small": 1}).collect()
    count = Counter(r.source for r in mixed)
    assert set(count) == {"large", "small"} and all(abs(n - 4000) < 250 for n in count.values())
    times = Counter(Counter(r.doc_id for r in mixed if r.source == "small").values())
    assert abs(times[2] / 2000 - 4 * np.exp(-2) / 2) < 0.04  # Poisson with mean 2
    assert [r.doc_id for r in mixed] != sorted(r.doc_id for r in mixed)
    assert sorted(mixed, key=str) == sorted(mix_sources(docs, {"large": 1, "small": 1}).collect(), key=str)
    assert not mix_sources(docs.limit(0)).count()


def test_best_fit_takes_the_tightest_bin():
    bins, offsets = best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8]


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [ENGLISH * i for i in range(1, 30)] + [None, "", "it's  a\n\ntest \n x² <|endoftext|>", GERMAN * 400, " a", "日本 b_c 12ab"]
    found = pack_documents(spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA), path, 256).collect()
    plain = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in found if r.doc_id == i), key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids) and all(r.length == 256 for r in own[1:])
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    filled: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256 and len(filled) <= 1.02 * sum(filled.values()) / 256 + 1


def test_token_ids_are_the_tokenizers_own():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, words, draw = Tokenizer.from_file(path), WordTokenizer(path), random.Random(5)
    pieces = [*" " * 12, "\u00a0", "\u3000", "\t", "\r\n", "\n", "\n\n", "\u2028", "\x85", "\x1c", "\x0b", "\u200b", "the", "World", "é", "e\u0301", "日本", "9", "²",
              "12", "_", "-", "...", "'s", "'", "don't", "(", "😀", "ß", "א", "<|", "|>"]
    for _ in range(50_000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 12)))
        assert words.ids(text).tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_words_are_encoded_many_at_a_time_and_once():
    words = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words.tokenizer = Mock(wraps=words.tokenizer)
    text = " ".join(a + b + c for a in "abcdefghij" for b in "klmnopqrst" for c in "uvwxyzaeio")  # 1,000 made-up words
    first = words.ids(text).tolist()
    assert len(words.tokenizer.mock_calls) <= 20
    words.tokenizer.reset_mock()
    assert words.ids(text).tolist() == first and not words.tokenizer.mock_calls


def test_forgotten_words_get_the_same_ids(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(packing, "REMEMBERED", 5)
    plain, words = Tokenizer.from_file(path), WordTokenizer(path)
    texts = ["'s it's l'été\n's", "", "a\0b  c", "    def f():\n        return 'd'\n  ", "<|endoftext|> x", "it's again", " "]
    for _ in range(2):
        assert [ids.tolist() for ids in words.ids_of_all(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>"</p>"</script></head><body>
<header><a href="/">Site name</a></header><nav><ul><li><a href=/a>Home<li><a href=/b>News</ul></nav>
<div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>First <b>bold</b>
 line&#33;<p>Second<br>half<!-- x --></p><div class="share">Share this</div></article><aside class="sidebar"><p>Popular posts</p></aside>
<form><label>Name</label><input></form><section class="comments"><p>Nice text, thanks</p></section><footer>&copy; me</footer></body></html>"""


def test_page_text(spark):
    pages = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p"), (None, "u", "<article><p>only this text here</p></article>")]
    found = {r.page_id: r for r in html_blocks.main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert found[1].text == "A & B\nFirst bold line!\nSecond half" and found[1].n_chars == len(found[1].text)
    assert found[2].text == found[3].text == "" and found[None].text == "only this text here"


@pytest.mark.parametrize("page, texts", [
    ("<p title=Bob's>First</p><p>It is second</p>", ["First", "It is second"]),
    ('<p title="5" tall">x</p>', ["x"]),
    ("<p class='a>b'>t</p>", ["t"]),
    ('<p a="x>y</p><p>z</p>', ["y", "z"]),
    ("a < b <b>c</b> <i", ["a < b c <i"]),
    ("x<!-- y", ["x"]),
])
def test_tags_are_read_as_browsers_do(page, texts):
    assert [text for _, text, _ in html_blocks.page_blocks(page)] == texts


@pytest.mark.parametrize("part", ["<a ", '<a b="', "<a b=\"'>", "<script ", "<!-- ", "</", "= ", '<a b=">" c=\''])
def test_broken_markup_takes_no_longer_than_its_length(part):
    began = time.process_time()
    html_blocks.page_blocks(part * (1_000_000 // len(part)))
    assert time.process_time() - began < 5  # a rescan per tag would take minutes


@pytest.mark.parametrize("around", ['<div id="story">{}</div>', "{}", '<div class="zq-main9">{}</div>', "<div><div>{}</div></div>"])
def test_articles_in_unknown_containers(spark, around):
    article = "<h1>Harbour plan</h1>" + "<p>The council met on Monday and agreed on a plan for the old harbour, closed for years.</p>" * 3
    page = ('<html><body><nav><ul><li><a href="/">Home</a><li><a href="/n">News</a></ul></nav>' + around.format(article)
            + '<div class="comments"><p>Great news, thanks for posting</p></div><footer>&copy; Harbour Press</footer></body></html>')
    (found,) = html_blocks.main_text(spark.createDataFrame([(1, "u", page)], "page_id bigint, url string, html string")).collect()
    assert found.text.split("\n")[0] == "Harbour plan" and found.text.count("\n") == 3 and "posting" not in found.text


def test_block_labels_hold_on_unseen_layouts():
    features, sizes, labels = html_blocks.padded(html_blocks.drawn_pages(300, 77))
    real = np.arange(len(features))[:, None] < sizes
    right = (html_blocks.trained_labeller().label(features, sizes) > 0) == labels
    assert right[real].mean() > 0.97


def test_archives_round_trip(spark, scratch):
    long = "<p>é</p>" * 300
    pages = [(1, "http://a/ b", long), (5, None, long), (9, "http://c", long), (2, "u", "short"), (3, "u", "short"), (4, "u", None), (None, "u", long), (9, "again", long)]
    packages = zip_archive.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{scratch}/packages")
    found = zip_archive.read_archives(packages).collect()
    assert len(found) == len(pages)
    for r in found:
        own = next((h or "").encode() for i, _, h in pages if i == r.page_id)
        assert (r.payload_bytes, r.payload_digest) == (len(own), hashlib.sha1(own).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 9) if r.page_id in (1, 5) else ("response", None))
        assert r.payload == (None if r.record_type == "revisit" else own)


def test_wide_zip_directories(tmp_path):
    """A directory whose numbers are all kept in ZIP64 fields, as in packages over 4 GB."""
    import struct

    from pyarrow import fs

    name, data = b"archive/x", b"payload"
    local = struct.pack("<IHHHHHIIIHH", 0x04034B50, 45, 0, 0, 0, 0, 0, 2**32 - 1, 2**32 - 1, len(name), 0) + name + data
    extra = struct.pack("<HHQQQ", 1, 24, len(data), len(data), 0)
    entry = struct.pack("<IHHHHHHIIIHHHHHII", 0x02014B50, 45, 45, 0, 0, 0, 0, 0, 2**32 - 1, 2**32 - 1, len(name), len(extra), 0, 0, 0, 0, 2**32 - 1) + name + extra
    end = struct.pack("<IQHHIIQQQQ", 0x06064B50, 44, 45, 45, 0, 0, 1, 1, len(entry), len(local))
    end += struct.pack("<IIQI", 0x07064B50, 0, len(local) + len(entry), 1) + struct.pack("<IHHHHIIH", 0x06054B50, 0, 0, 2**16 - 1, 2**16 - 1, 2**32 - 1, 2**32 - 1, 0)
    (tmp_path / "wide.zip").write_bytes(local + entry + end)
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "wide.zip")) as file:
        start, size = zip_archive.stored_members(file)["archive/x"]
        assert file.read_at(size, start) == data


@pytest.mark.parametrize("text, kinds", [
    # Made-up addresses and numbers.
    ("é mail a.b@mail.example.com, or 10.0.0.300 and 10.0.0.30.", ["email:7:27", "ip:47:56"]),
    ("card 4111 1111 1111 1111 or 4111 1111 1111 1112", ["card:5:24"]),
    ("ring +1 (555) 010-6633 now", ["phone:5:22"]),
    ("Tel. 030 5550 1234 werktags", ["phone:5:18"]),
    ("In 2019 there were 45 people", []),
    ("Please send it to jane at example dot com, or to Kim dot Roe at mail dot example dot org.", ["email:18:41", "email:49:88"]),
    ("jane at example dot com", ["email:0:23"]),
    ("They looked at the dot on the wall; find us at example dot com", []),
])
def test_personal_data(spark, text, kinds):
    rows = [(1, text), (2, None), (3, "")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[1].spans == ",".join(kinds)
    assert found[2].spans == found[3].spans == "" and found[2].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_patterns_match_plain_expressions_and_stay_fast():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    draw = random.Random(4)
    for _ in range(20_000):  # made-up strings that are nearly addresses
        text = "".join(draw.choices(["a", "b-", ".", "@", "_", " ", "é", "1", "25", ".7", "x@y.z", "1.2.3"], k=draw.randint(0, 14)))
        want = [("email", *m.span()) for m in email.finditer(text)]
        want += [("ip", *m.span()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in personal_data.pattern_spans(text) if s[0] in ("email", "ip")] == want, text
    began = time.process_time()
    for long in ("9" * 1_000_000, "x" * 1_000_000, "1." * 500_000, "a@" * 500_000):
        personal_data.pattern_spans(long)
    assert time.process_time() - began < 10


def test_long_texts_are_scored_part_by_part(spark, monkeypatch):
    texts = [ENGLISH * 50, GERMAN * 50, "", "a", ENGLISH]
    model = language.TextModel([ENGLISH * 5, GERMAN * 5], ["en", "de"])
    whole, sizes = model.score(pa.array(texts))
    monkeypatch.setattr(language, "SCORES_HELD", 14)
    parts, part_sizes = model.score(pa.array(texts))
    assert np.allclose(whole, parts) and (sizes == part_sizes).all()

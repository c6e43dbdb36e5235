"""Personal data in texts: fixed patterns, and a conditional random field for what they miss."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds in the order in which spans are listed; the patterns find the first four.
KINDS = ("email", "ip", "card", "phone", "iban", "id")
#: O, and for each kind the first word of a span and a further one.
LABELS = ("O", *(f"{place}-{kind}" for kind in KINDS for place in "BI"))
FEATURES = 1 << 12

#: What may stand before and after the @ of an e-mail address.
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: The rest of an address in words, such as "jane at example dot com", in English, Spanish, French and German.
_IN_WORDS = "|".join(
    rf" (?:{dot} [\w-]+ )*{at} [\w-]+(?: {dot} [\w-]+)+" for at, dot in (("at", "(?:dot|punkt)"), ("arroba", "punto"), ("arobase", "point"))
)
_TELLING = re.compile(rf"[0-9@]|[\[(]at[\])]|(?i:{_IN_WORDS})")
_SPACE = re.compile(r"\s")
_DIGIT = re.compile(r"[0-9]")


def _passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in found.split("."))
    digits = "".join(_DIGIT.findall(found))
    if kind == "card":
        return 13 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def email_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """E-mail addresses, found outwards from each @, so that long runs of letters are read once."""
    end = after = 0
    while (at := text.find("@", after)) >= 0:
        start = max((m.end() for m in _NOT_LOCAL.finditer(text, max(end, after), at)), default=max(end, after))
        after = at + 1
        if start < at and (domain := _DOMAIN.match(text, after)):
            end = after = domain.end()
            yield "email", start, end


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans by the fixed patterns: per kind leftmost and non-overlapping, without those that fail their check."""
    needs = {"phone": "+", "ip": ".", "card": ""}
    return [*email_spans(text)] + [(k, *m.span()) for k, p in _PATTERNS.items() if needs[k] in text for m in p.finditer(text) if _valid(k, m[0])]


def telling_runs(text: str) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Runs of neighbouring words that hold a digit or an at sign, each with the word before it.

    An address in words ("jane at example dot com") counts as one such word.
    Other words are never personal to the model, so its best labels for a text
    are those of these runs, each decoded by itself.
    """
    run: list[tuple[int, int]] = []
    lead, at = "", 0
    while found := _TELLING.search(text, at):
        start = found.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        start += text[start] == " "
        stop = _SPACE.search(text, found.end())
        end = stop.start() if stop else len(text)
        if run and text[run[-1][1] : start].strip():
            yield lead, run
            run = []
        if not run:
            before = text[max(0, start - 30) : start].split()
            lead = before[-1].lower().strip(".:,") if before else ""
        run.append((start, end))
        at = end
    if run:
        yield lead, run


def _shape(word: str) -> str:
    return re.sub(r"[0-9]", "9", re.sub(r"[a-zß-ÿ]", "x", re.sub(r"[A-Z]", "X", word)))


def word_features(lead: str, words: list[str]) -> list[list[int]]:
    """Hashed features of each word: its shape, its neighbours' shapes, its digits, and the run's leading word.

    Of an address in words, its first and last word stand for its shape and ends.
    """
    shapes = [_shape(w) for w in words]
    brief = [re.sub(r"(.)\1+", r"\1", s) for s in shapes]
    total = sum(s.count("9") for s in shapes)
    rows = []
    for i, shape in enumerate(shapes):
        parts = words[i].lower().strip(".,;:!?").split(" ")
        whole, ends = (f"{parts[0]} ", f"{parts[-1]} ") if len(parts) > 1 else (shape, shape[0] + shape[-1])
        names = (
            "bias", f"s {whole}", f"b {brief[i]}", f"n {shape.count('9')}", f"t {min(total, 30)}", f"w {len(words)} {i}",
            f"< {shapes[i - 1] if i else '^'}", f"> {shapes[i + 1] if i + 1 < len(shapes) else '$'}", f"l {lead}", f"l {lead} {i > 0}",
            f"e {ends}", f"a {'@' in shape or '(xx)' in shape or '[xx]' in shape}",
        )
        rows.append([zlib.crc32(n.encode()) % FEATURES for n in names])
    return rows


class ChainField:
    """A linear-chain conditional random field over word labels."""

    def __init__(self) -> None:
        self.emit = np.zeros((FEATURES, len(LABELS)))
        self.move = np.zeros((len(LABELS) + 1, len(LABELS)))  # the last row is the start
        for i, label in enumerate(LABELS):
            if label[0] == "I":  # only follows a word of the same kind
                self.move[[j for j, x in enumerate((*LABELS, "start")) if x[2:] != label[2:] or x == "start"], i] = -1e4

    def fit(self, runs: list[tuple[list[list[int]], list[int]]], rounds: int = 120, rate: float = 0.3, decay: float = 2e-3) -> ChainField:
        """Gradient ascent on the likelihood of whole label sequences, by forward and backward sums."""
        free = self.move > -1e3
        for step in range(rounds):
            emit, move = -decay * self.emit, -decay * self.move * free
            for rows, gold in runs:
                score = self.emit[np.array(rows)].sum(1)
                ahead, back = [self.move[-1] + score[0]], [np.zeros(len(LABELS))]
                for s in score[1:]:
                    ahead.append(np.logaddexp.reduce(ahead[-1][:, None] + self.move[:-1], 0) + s)
                for s in score[:0:-1]:
                    back.append(np.logaddexp.reduce(self.move[:-1] + s + back[-1], 1))
                back.reverse()
                total = np.logaddexp.reduce(ahead[-1])
                for t, row in enumerate(rows):
                    change = -np.exp(ahead[t] + back[t] - total)
                    change[gold[t]] += 1
                    np.add.at(emit, row, change)
                    if t:
                        move[:-1] -= np.exp(ahead[t - 1][:, None] + self.move[:-1] + score[t] + back[t] - total)
                        move[gold[t - 1], gold[t]] += 1
                    else:
                        move[-1] += change
            self.emit += rate * emit / np.sqrt(1 + step / 20)
            self.move += rate * move * free / np.sqrt(1 + step / 20)
        return self

    def decode(self, runs: list[list[list[int]]]) -> list[list[int]]:
        """The best labels of each run by Viterbi, all runs of a length at once."""
        out: list[list[int]] = [[]] * len(runs)
        by_size: dict[int, list[int]] = {}
        for i, run in enumerate(runs):
            by_size.setdefault(len(run), []).append(i)
        for size, own in by_size.items():
            best, links = None, []
            for t in range(size):
                score = self.emit[np.array([runs[i][t] for i in own])].sum(1)
                if best is None:
                    best = self.move[-1] + score
                else:
                    ways = best[:, :, None] + self.move[:-1]
                    links.append(ways.argmax(1))
                    best = ways.max(1) + score
            labels = [best.argmax(1)]
            for link in reversed(links):
                labels.append(link[np.arange(len(own)), labels[-1]])
            for i, path in zip(own, np.array(labels[::-1]).T.tolist()):
                out[i] = path
        return out


def labelled_runs(lines: list[str]) -> list[tuple[list[list[int]], list[int]]]:
    """Training runs from lines in which ``[kind:...]`` marks the personal spans."""
    runs = []
    for line in lines:
        plain, spans = "", []
        for piece in re.split(r"(\[(?:%s):.*?\](?=[\s.,]|$))" % "|".join(KINDS), line):
            if m := re.fullmatch(r"\[(\w+):(.*)\]", piece):
                spans.append((m[1], len(plain), len(plain) + len(m[2])))
                piece = m[2]
            plain += piece
        for lead, run in telling_runs(plain):
            gold, before = [], None
            for a, b in run:
                own = next((s for s in spans if s[1] < b and a < s[2]), None)
                gold.append(LABELS.index(f"{'I' if own == before else 'B'}-{own[0]}") if own else 0)
                before = own
            runs.append((word_features(lead, [plain[a:b] for a, b in run]), gold))
    return runs


@lru_cache(maxsize=1)
def trained_field() -> ChainField:
    lines = (Path(__file__).parent / "personal_examples.txt").read_text(encoding="utf-8").splitlines()
    return ChainField().fit(labelled_runs([x for x in lines if x and x[0] != "#"]))


def added_spans(texts: list[str], found: list[list[tuple[str, int, int]]], field: ChainField) -> list[list[tuple[str, int, int]]]:
    """Spans that the field sees and that overlap none of the patterns' own."""
    where, rows = [], []
    for i, text in enumerate(texts):
        for lead, run in telling_runs(text):
            where.append((i, run))
            rows.append(word_features(lead, [text[a:b] for a, b in run]))
    out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for (i, run), labels in zip(where, field.decode(rows)):
        spans: list[list] = []
        for (a, b), label in zip(run, labels):
            if LABELS[label][0] == "B":
                spans.append([LABELS[label][2:], a, b])
            elif label:
                spans[-1][2] = b
        for kind, a, b in spans:
            b = a + len(texts[i][a:b].rstrip(".,;:!?"))
            if b > a and not any(x < b and a < y for _, x, y in found[i]):
                out[i].append((kind, a, b))
    return out


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers, bank accounts and identity numbers in whole texts.

    Fixed patterns find the first four kinds; a conditional random field over
    word shapes, trained on a small labelled table, adds spans written in
    other ways (national phone numbers, veiled addresses) and the other kinds.

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the
    patterns' spans; ``base_sha256`` of their list; and ``spans``, the list of
    all, as ``kind:start:end`` in code points, by kind and start.  Null and
    empty texts have none.  Rows are independent; an empty table gives an
    empty table.
    """
    field = trained_field()
    counts = [f"n_{k}" for k in ("email", "ip", "card", "phone")]
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, {', '.join(f'{c} bigint' for c in counts)}, base_sha256 string, spans string"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                base = [pattern_spans(t) for t in texts]
                more = added_spans(texts, base, field)
                columns = [pa.array([sum(k == c[2:] for k, _, _ in b) for b in base], pa.int64()) for c in counts]
                digests = pa.array([hashlib.sha256(_listed(b).encode()).hexdigest() for b in base], pa.string())
                spans = pa.array([_listed(b + m) for b, m in zip(base, more)], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), *columns, digests, spans], ["doc_id", *counts, "base_sha256", "spans"])

    return docs.select(id_col, text_col).mapInArrow(find, schema)

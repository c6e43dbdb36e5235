"""Language identification that weighs a text's letters against what its markup, address and host suggest."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kakeibo.llm.storage import free_name, saved
from kakeibo.llm.textbytes import text_blocks

#: Hashed letter triples of the text model.
SLOTS = 1 << 15
#: Numbers (triples × languages) that scoring looks up at once.
SCORES_HELD = 1 << 22
#: A letter is in three triples, so a triple counts for a third of its evidence.
TRIPLE_WEIGHT = 1 / 3
#: Pseudo-counts by which a host leans on its domain, a domain on its suffix, and a suffix on the whole corpus.
LEAN = 20.0
#: How far a text's mean log-likelihood may lie below the usual one; random letters and other languages lie further.
BELOW_USUAL = 3.0
#: Shorter texts are too uneven for that; a single key or address would decide.
JUDGED = 200
#: Three-letter codes of languages that have a two-letter code as well; those after them name no language.
SHORT_CODES = dict(pair.split(":") for pair in """
    aar:aa abk:ab afr:af aka:ak alb:sq amh:am ara:ar arg:an arm:hy asm:as ava:av ave:ae aym:ay aze:az bak:ba bam:bm
    baq:eu bel:be ben:bn bih:bh bis:bi bod:bo bos:bs bre:br bul:bg bur:my cat:ca ces:cs cha:ch che:ce chi:zh chu:cu
    chv:cv cor:kw cos:co cre:cr cym:cy cze:cs dan:da deu:de div:dv dut:nl dzo:dz ell:el eng:en epo:eo est:et eus:eu
    ewe:ee fao:fo fas:fa fij:fj fin:fi fra:fr fre:fr fry:fy ful:ff geo:ka ger:de gla:gd gle:ga glg:gl glv:gv gre:el
    grn:gn guj:gu hat:ht hau:ha heb:he her:hz hin:hi hmo:ho hrv:hr hun:hu hye:hy ibo:ig ice:is ido:io iii:ii iku:iu
    ile:ie ina:ia ind:id ipk:ik isl:is ita:it jav:jv jpn:ja kal:kl kan:kn kas:ks kat:ka kau:kr kaz:kk khm:km kik:ki
    kin:rw kir:ky kom:kv kon:kg kor:ko kua:kj kur:ku lao:lo lat:la lav:lv lim:li lin:ln lit:lt ltz:lb lub:lu lug:lg
    mac:mk mah:mh mal:ml mao:mi mar:mr may:ms mkd:mk mlg:mg mlt:mt mon:mn mri:mi msa:ms mya:my nau:na nav:nv nbl:nr
    nde:nd ndo:ng nep:ne nld:nl nno:nn nob:nb nor:no nya:ny oci:oc oji:oj ori:or orm:om oss:os pan:pa per:fa pli:pi
    pol:pl por:pt pus:ps que:qu roh:rm ron:ro rum:ro run:rn rus:ru sag:sg san:sa sin:si slk:sk slo:sk slv:sl sme:se
    smo:sm sna:sn snd:sd som:so sot:st spa:es sqi:sq srd:sc srp:sr ssw:ss sun:su swa:sw swe:sv tah:ty tam:ta tat:tt
    tel:te tgk:tg tgl:tl tha:th tib:bo tir:ti ton:to tsn:tn tso:ts tuk:tk tur:tr twi:tw uig:ug ukr:uk urd:ur uzb:uz
    ven:ve vie:vi vol:vo wel:cy wln:wa wol:wo xho:xh yid:yi yor:yo zha:za zho:zh zul:zu
    mis: mul: und: zxx:
""".split())

_FOLDED = np.arange(256, dtype=np.uint8)  # ASCII letters in lower case; digits, signs and controls are spaces
_FOLDED[:128] = [ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(128)]


def letter_triples(data: np.ndarray) -> np.ndarray:
    """The slot of the three bytes that begin at each place; places in runs of spaces go to slot 0."""
    folded = _FOLDED[data].astype(np.uint32)
    folded = np.append(folded, [32, 32]).astype(np.uint32)
    a, b, c = folded[:-2], folded[1:-1], folded[2:]
    slots = ((a * 65536 + b * 256 + c) * np.uint32(2654435761)) >> np.uint32(17)
    return np.where((b == 32) & ((a == 32) | (c == 32)), 0, np.maximum(slots, 1))


class TextModel:
    """Log-likelihood of letter triples under each language, and how low a text's mean may fall."""

    def __init__(self, texts: list[str], labels: list[str]):
        self.languages = sorted(set(labels))
        counts = np.zeros((SLOTS, len(self.languages)))
        slots = [letter_triples(np.frombuffer(t.encode(), np.uint8)) for t in texts]
        for own, label in zip(slots, labels):
            counts[:, self.languages.index(label)] += np.bincount(own, minlength=SLOTS)
        counts[0] = 0
        self.table = np.log((counts + 0.05) / (counts.sum(0) + 0.05 * SLOTS)).astype(np.float32)
        self.table[0] = 0
        means = [self.table[s].sum(0).max() / max(1, np.count_nonzero(s)) for s in slots if np.count_nonzero(s) >= JUDGED]
        self.floor = float(np.median(means)) - BELOW_USUAL if means else -np.inf

    def score(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the log-likelihood of each language and the number of triples."""
        scores, sizes = np.zeros((len(column), len(self.languages))), np.zeros(len(column), np.int64)
        for first, end, data, offsets in text_blocks(column):
            slots = letter_triples(data)
            for back in (1, 2):  # triples that reach into the next text
                slots[np.maximum(offsets[1:] - back, offsets[:-1])[offsets[:-1] < offsets[1:]]] = 0
            step = max(1, SCORES_HELD // len(self.languages))
            for at in range(0, len(slots), step):  # a long text is scored part by part
                part = slots[at : at + step]
                places = np.clip(offsets - at, 0, len(part))
                filled = np.flatnonzero(places[:-1] < places[1:])
                scores[first + filled] += np.add.reduceat(self.table[part], places[filled], axis=0, dtype=np.float64)
                sizes[first + filled] += np.add.reduceat(part > 0, places[filled], dtype=np.int64)
        return scores, sizes


def primary_language(tag: Column) -> Column:
    """The language of a tag such as ``pt-BR`` or ``fil_PH``: all before the first hyphen or underscore.

    Languages with codes of two and of three letters get the shorter one, so ``eng`` is ``en``.
    """
    first = F.lower(F.trim(F.substring_index(F.translate(tag, "_", "-"), "-", 1)))
    short = F.create_map(*(F.lit(code) for pair in SHORT_CODES.items() for code in pair))
    return F.coalesce(F.try_element_at(short, first), first)


def train_text_model(docs: DataFrame, text_col: str, label: Column, rows: int, chars: int) -> TextModel:
    """Fit the text model on the first ``chars`` of ``rows`` different labelled texts at most, chosen by hash.

    The languages take turns, so a rare one is there with as many texts as a
    common one, or with all it has.  Only hashes are compared to choose them: the
    smallest in each of ``rows`` slots per language, of which equal texts fill one.
    """
    labelled = docs.select(F.col(text_col).alias("text"), label.alias("label")).where("label is not null and length(text) > 0")
    labelled = labelled.withColumn("hash", F.xxhash64("text"))
    chosen = labelled.groupBy("label", F.pmod("hash", F.lit(rows)).alias("slot")).agg(F.min("hash").alias("hash"))
    chosen = chosen.withColumn("turn", F.row_number().over(Window.partitionBy("label").orderBy("hash")))
    chosen = chosen.orderBy("turn", "hash", "label").limit(rows).select("label", "hash")
    sample = labelled.join(F.broadcast(chosen), ["label", "hash"]).groupBy("label", "hash").agg(
        F.first(F.substring("text", 1, chars)).alias("text")).collect()
    return TextModel([r["text"] for r in sample], [r["label"] for r in sample])


def _leaning_priors(counts: DataFrame, levels: list[str], languages: int) -> DataFrame:
    """P(language | host) for every host: each level's counts lean on the next wider level's estimate."""
    names = [f"n{i}" for i in range(languages)]

    def total(keys: list[str]) -> DataFrame:
        sums = counts.groupBy(*keys).agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in (*names, "size")))
        return sums.select(*keys, F.array(*names).alias("n"), "size")

    wide = total([]).select(F.expr(f"transform(n, x -> (x + 1) / (size + {languages}))").alias("prior"))
    for depth in range(1, len(levels) + 1):
        keys = levels[:depth]
        own = total(keys).join(F.broadcast(wide)) if depth == 1 else total(keys).join(wide, keys[:-1])
        wide = own.select(*keys, F.expr(f"zip_with(n, prior, (x, p) -> (x + {LEAN} * p) / (size + {LEAN}))").alias("prior"))
    return wide


def identify_language(
    docs: DataFrame,
    *,
    text_col: str = "text",
    declared: Column | None = None,
    host: Column | None = None,
    training_rows: int = 4000,
    training_chars: int = 20_000,
    least_confidence: float = 0.5,
) -> DataFrame:
    """Add ``language``, ``language_confidence`` and ``language_accepted`` to every row of ``docs``.

    Three kinds of evidence are multiplied by Bayes' rule:

    - the text: a model of hashed letter triples, fitted on the first
      ``training_chars`` of ``training_rows`` texts at most, dealt evenly over
      all declared languages, and applied to whole texts;
    - ``declared``, the language that the markup or metadata names: how often
      texts of each language are declared so, counted over all rows;
    - ``host``, a host name or any other source name: the languages of the
      texts on it, leaning on those of its domain, its address suffix and the
      whole corpus, counted over all rows by grouped aggregation.

    A text is rejected if it has no letters, if no language reaches
    ``least_confidence``, or if its letters fit no known language.  Null texts
    are empty and rejected.  A null or unknown declaration or host adds no
    evidence of its own.  Without any declared text there is nothing to learn
    from: languages are null and texts with letters are accepted.  Existing
    columns of the three names are replaced.
    """
    added = ["language", "language_confidence", "language_accepted"]
    named = primary_language(declared) if declared is not None else F.lit(None).cast("string")
    place = F.lower(F.trim(host)) if host is not None else F.lit(None).cast("string")
    model = train_text_model(docs, text_col, F.nullif(named, F.lit("")), training_rows, training_chars)
    if not model.languages:
        plain = docs.drop(*(c for c in added if c != text_col))
        letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
        return plain.withColumns(dict(zip(added, (F.lit(None).cast("string"), F.lit(0.0), letters))))
    size, languages = len(model.languages), F.array(*map(F.lit, model.languages))

    @F.arrow_udf("int")
    def likeliest(text: pa.Array) -> pa.Array:
        scores, sizes = model.score(text)
        return pa.array(np.where(sizes > 0, scores.argmax(1), -1).astype(np.int32))

    seen = docs.select(likeliest.asNondeterministic()(F.col(text_col)).alias("best"), named.alias("declared"), place.alias("host"))
    seen = saved(seen.where("best >= 0").groupBy("declared", "host", "best").count(), "language-counts")
    parts = F.split("host", r"\.")
    levels = {"suffix": F.element_at(parts, -1), "domain": F.array_join(F.slice(parts, F.greatest(F.size(parts) - 1, F.lit(1)), 2), ".")}
    each = [F.sum(F.when(F.col("best") == i, F.col("count")).otherwise(0)).alias(f"n{i}") for i in range(size)]
    hosts = _leaning_priors(seen.where("host is not null").withColumns(levels).groupBy("suffix", "domain", "host").agg(*each, F.sum("count").alias("size")), ["suffix", "domain", "host"], size)
    key, prior = free_name(docs, "_host"), free_name(docs, "_prior")
    hosts = saved(hosts.select(F.col("host").alias(key), F.col("prior").alias(prior)), "language-hosts")

    said = {r["declared"]: np.array(r[1:], float) for r in seen.where(F.col("declared").isin(model.languages)).groupBy("declared").agg(*each).collect()}
    totals = np.array(seen.agg(*each).first(), float)
    declared_as = {d: np.log((n + 1) / (np.nan_to_num(totals) + len(said) + 1)).tolist() for d, n in said.items()}
    floor, least = model.floor, least_confidence

    @F.arrow_udf("struct<best: int, confidence: double, accepted: boolean>")
    def judged(text: pa.Array, named: pa.Array, prior: pa.Array) -> pa.Array:
        scores, sizes = model.score(text)
        mean = scores.max(1) / np.maximum(sizes, 1)
        belief = scores * TRIPLE_WEIGHT
        belief += np.array([declared_as.get(d, [0.0] * size) for d in named.to_pylist()]).reshape(-1, size)
        belief += np.log(np.array([p or [1.0] * size for p in prior.to_pylist()], float).reshape(-1, size))
        belief = np.exp(belief - belief.max(1, keepdims=True))
        belief /= belief.sum(1, keepdims=True)
        accepted = (sizes > 0) & (belief.max(1) >= least) & ((mean >= floor) | (sizes < JUDGED))
        return pa.StructArray.from_arrays(
            [pa.array(belief.argmax(1).astype(np.int32)), pa.array(belief.max(1)), pa.array(accepted)], ["best", "confidence", "accepted"]
        )

    found = free_name(docs, "_found")
    joined = docs.withColumn(found, place).join(hosts, F.col(found) == F.col(key), "left")
    joined = joined.withColumn(found, judged.asNondeterministic()(F.col(text_col), named, F.col(prior)))
    result = joined.select(
        *(c for c in docs.columns if c.lower() not in added),
        F.when(F.col(f"{found}.accepted"), languages[F.col(f"{found}.best")]).alias(added[0]),
        F.col(f"{found}.confidence").alias(added[1]),
        F.col(f"{found}.accepted").alias(added[2]),
    )
    return result

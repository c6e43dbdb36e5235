"""Text cleaning as JVM-side column expressions.

Everything here builds a ``Column``; no Python runs per row.  Spark has no
Unicode normaliser, so the NFKC step that number cleaning needs is applied
through a character table generated once from :mod:`unicodedata`.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property (tabs, line breaks, NBSP, U+3000 ...).
_WS = r"\p{IsWhite_Space}"
_TRIM_RE = rf"^{_WS}+|{_WS}+\z"

_NUMERIC_KEEP = "0123456789.-"


def utrim(c: Column) -> Column:
    """Trim Unicode white space (tabs, U+3000, NBSP ...) from both ends."""
    return F.regexp_replace(c, _TRIM_RE, "")


def trimmed_or_null(c: Column) -> Column:
    """The Unicode-trimmed value, NULL when that is empty."""
    return F.nullif(utrim(c), F.lit(""))


@lru_cache(maxsize=1)
def _nfkc_numeric_tables() -> tuple[str, str, dict[str, str]]:
    """Characters whose NFKC form contains digits, '.' or '-'.

    Returns (single_from, single_to, multi) where single chars map to one kept
    character and ``multi`` maps a char to several (for example a circled 10).
    Characters whose NFKC form keeps nothing are removed later anyway.
    """
    src, dst, multi = [], [], {}
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        kept = "".join(c for c in unicodedata.normalize("NFKC", ch) if c in _NUMERIC_KEEP)
        if not kept:
            continue
        if len(kept) == 1:
            src.append(ch)
            dst.append(kept)
        else:
            multi[ch] = kept
    return "".join(src), "".join(dst), multi


def _regex_class(chars) -> str:
    return "".join(f"\\x{{{ord(c):X}}}" for c in chars)


def nfkc_numeric_chars(c: Column) -> Column:
    """NFKC-normalise ``c`` and keep only ASCII digits, '.' and '-'.

    Equivalent to ``re.sub(r'[^0-9.-]', '', unicodedata.normalize('NFKC', s))``
    character by character, evaluated inside the JVM.  ``c`` is referenced
    once, so the expression stays small however complex ``c`` is.
    """
    single_from, single_to, multi = _nfkc_numeric_tables()
    keep_class = "0-9.\\-" + _regex_class(single_from) + _regex_class(multi)
    kept = F.regexp_replace(c, f"[^{keep_class}]", "")
    expanded = F.concat_ws(
        "", F.transform(F.split(kept, ""), lambda ch: F.coalesce(F.element_at(_multi_char_map(), ch), ch))
    )
    return F.translate(expanded, single_from, single_to)


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _multi_char_map() -> Column:
    """Map literal from each multi-character NFKC source char to its kept characters."""
    _, _, multi = _nfkc_numeric_tables()
    return F.expr("map(" + ", ".join(f"{_sql_text(k)}, {_sql_text(v)}" for k, v in multi.items()) + ")")


def _whole_match(s: Column, pattern: str, dtype: str) -> Column:
    """``s`` cast to ``dtype`` when it fully matches ``pattern``, else NULL (``s`` referenced once)."""
    return F.nullif(F.regexp_extract(s, f"^({pattern})\\z", 1), F.lit("")).try_cast(dtype)


def clean_csv_number(c: Column, dtype: str = "decimal(20,8)") -> Column:
    """Number cleaning of uploaded CSV cells.

    NFKC, drop everything but digits, '.' and '-', then require
    ``-?digits(.digits)?``; anything else is NULL.  So ``(500)`` reads 500 and
    ``1e3`` reads 13.
    """
    return _whole_match(nfkc_numeric_chars(c), r"-?[0-9]+(?:\.[0-9]+)?", dtype)


def plain_decimal(c: Column, dtype: str = "decimal(20,8)") -> Column:
    """A plain finite decimal number after a Unicode trim, else NULL.

    A sign, a decimal point and an exponent are accepted (1e3 is 1000);
    separators, currency marks, NaN and Infinity are not.  The value is rounded
    half up to the type's places, NULL when too large for it.
    """
    # An exponent of four digits or more decides as 999 does, and keeps the number short.
    short = F.regexp_replace(utrim(c), r"([eE][+-]?)0*[1-9][0-9]{3,}\z", "$1" + "999")
    return _whole_match(short, r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", dtype)


def decimal_text(c: Column) -> Column:
    """Plain decimal text without trailing zeros or a trailing point.

    ``100.50000000`` gives ``100.5`` and ``100.00000000`` gives ``100``;
    integers are unchanged.
    """
    return F.regexp_replace(c.cast("string"), r"\.0*\z|(\.[0-9]*[1-9])0+\z", "$1")

"""Text and identifier expressions.

All are built-in Spark SQL functions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Accented Latin letters and their base letters, built from Unicode decomposition.

    Covers Latin-1 Supplement and Latin Extended-A/B: every letter whose canonical
    decomposition is an ASCII letter followed only by combining marks.
    """
    src, dst = [], []
    for cp in range(0xC0, 0x250):
        ch = chr(cp)
        parts = unicodedata.normalize("NFD", ch)
        if len(parts) > 1 and parts[0].isascii() and parts[0].isalpha() and all(
            unicodedata.category(p) == "Mn" for p in parts[1:]
        ):
            src.append(ch)
            dst.append(parts[0])
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()

# White space removed from both ends of a value: ASCII controls used as space,
# no-break space and the Unicode space separators.
WHITESPACE = (" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces).

    Most values have a printable ASCII character at each end and need no trimming. Comparing
    the ends shows that far more cheaply than a pattern or a trim by set.
    """
    trimmed = c.between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(trimmed, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def normalize_name(c: Column) -> Column:
    """Comparable form of a place name.

    Trim, delete every Unicode punctuation character and combining mark, strip accents, trim again and
    upper-case. Inner spaces stay, so ``Embu-Guaçu`` becomes ``EMBUGUACU``.
    """
    c = trim_ws(c)
    c = F.regexp_replace(c, r"[\p{P}\p{Mn}]", "")
    c = F.translate(c, ACCENTED, UNACCENTED)
    c = trim_ws(c)
    return F.upper(c)


def strip_check_digit(c: Column) -> Column:
    """Six-digit municipality code from the seven-digit code (drops the check digit)."""
    return F.substring(c, 1, 6)


def canonical_id(c: Column, width: int = 7) -> Column:
    """Facility id in one canonical form: trimmed digits left-padded with zeros.

    Text that is not 1 to ``width`` ASCII digits after trimming gives NULL, so ids
    that differ only in leading zeros or surrounding spaces compare equal.
    """
    t = trim_ws(c)
    return F.when(t.rlike(f"^[0-9]{{1,{width}}}$"), F.lpad(t, width, "0"))


def composite_key(*columns: Column, sep: str = "-", missing: str = "NA") -> Column:
    """Join key parts with ``sep``; a NULL part prints as ``missing``."""
    return F.concat_ws(sep, *[F.coalesce(c, F.lit(missing)) for c in columns])


def suffix_labels(c: Column, members: list[str], suffix: str) -> Column:
    """Append ``suffix`` to the values listed in ``members``."""
    return F.when(c.isin(members), F.concat(c, F.lit(suffix))).otherwise(c)

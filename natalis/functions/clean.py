"""Cleaning rules for coded and numeric registry fields, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalis.functions.text import trim_ws


def blank_to_null(c: Column) -> Column:
    """Trimmed text, with blank text as NULL."""
    return F.nullif(trim_ws(c), F.lit(""))


def parse_int(c: Column) -> Column:
    """Whole number from text; text that is not an integer gives NULL.

    The cast itself ignores ASCII blanks at the ends, so text it accepts parses to
    the same number after trimming; only the rest is trimmed of other white space
    and cast again, which keeps the common case to one cast.
    """
    return F.coalesce(c.try_cast("int"), trim_ws(c).try_cast("int"))


def null_sentinels(c: Column, sentinels: list[int]) -> Column:
    """NULL where the value is one of the "unknown" codes."""
    return F.when(~c.isin(sentinels), c) if sentinels else c


def null_out_of_range(c: Column, high: int | None = None, low: int | None = None) -> Column:
    """NULL where the value lies outside ``[low, high]``; the row is kept."""
    cond = F.lit(True)
    if high is not None:
        cond = cond & (c <= high)
    if low is not None:
        cond = cond & (c >= low)
    return F.when(cond, c)


def decode(c: Column, codebook: dict[str, str]) -> Column:
    """Label of a code, comparing trimmed text; codes outside the codebook give NULL.

    Codes carry no edge white space, so a value equal to a code is already trimmed;
    only values that match no code as they stand are trimmed and looked up again.
    """
    if any(code != code.strip() or not code for code in codebook):
        raise ValueError("codes must be non-empty and carry no edge white space")
    labels = F.create_map(*[F.lit(x) for pair in codebook.items() for x in pair])
    return F.coalesce(labels[c], labels[trim_ws(c)])


def band(c: Column, bands: list[tuple[str, int | None, int | None]]) -> Column:
    """Label of the inclusive range a number falls in; NULL outside every band."""
    out = None
    for label, low, high in bands:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (c >= low)
        if high is not None:
            cond = cond & (c <= high)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def classify_preterm(
    gestation_code: Column,
    induced: Column,
    prelabour: Column,
    preterm_codes: list[str],
    term_codes: list[str],
    yes_code: str,
    induced_decoded: Column,
    prelabour_decoded: Column,
) -> Column:
    """Preterm type of a birth: ``eletivo``, ``espontaneo``, ``termo`` or NULL.

    A preterm birth is elective when labour was induced or a caesarean was done
    before labour, unknown when both flags are unknown, and spontaneous otherwise.
    """
    g = trim_ws(gestation_code)
    yes = (trim_ws(induced) == yes_code) | (trim_ws(prelabour) == yes_code)
    preterm = (
        F.when(F.coalesce(yes, F.lit(False)), F.lit("eletivo"))
        .when(induced_decoded.isNull() & prelabour_decoded.isNull(), F.lit(None))
        .otherwise(F.lit("espontaneo"))
    )
    return F.when(g.isin(preterm_codes), preterm).when(g.isin(term_codes), F.lit("termo"))


def label_flag(c: Column, no: str = "Não", yes: str = "Sim") -> Column:
    """``no`` for 0, ``yes`` for any other value, NULL for NULL."""
    return F.when(c == 0, F.lit(no)).when(c != 0, F.lit(yes))


def collapse_levels(c: Column, groups: dict[str, list[str]]) -> Column:
    """Merge labels into coarser levels: ``{new_level: [old labels]}``; others give NULL."""
    out = None
    for new, olds in groups.items():
        out = F.when(c.isin(olds), F.lit(new)) if out is None else out.when(c.isin(olds), F.lit(new))
    return out

"""Scalar column functions.

Everything here builds a ``pyspark.sql.Column`` out of built-in functions so
that it stays inside whole-stage code generation.
"""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "HIT",
    "MISS",
    "PENDING",
    "FIRE",
    "LABELS",
    "TIER_CUTS",
    "once",
    "in_one_step",
    "round2",
    "pct",
    "strip_ws",
    "html_unescape",
    "html_text",
    "digits_to_int",
    "inning_value",
    "fireball_tier",
    "fireball_rating",
    "confidence_label",
    "label_order",
    "pick_result",
    "record_text",
    "stable_unit",
]

# Result texts shown on the dashboard and stored in the results table.
HIT = "✅ HIT"
MISS = "❌ MISS"
PENDING = "Pending"
FIRE = "🔥"

# Confidence labels in display order (Strong first).
LABELS = ["Strong", "Medium", "Caution", "Weak"]

# Lower bounds of fireball tiers 5, 4, 3, 2, 1 on the probability (0-100 scale).
TIER_CUTS = [(5, 70.0), (4, 65.0), (3, 55.0), (2, 50.0), (1, 45.0)]

#: One-digit innings as the stored table writes them, with and without a decimal.
_DIGITS = [f"{digit}{end}" for digit in range(10) for end in ("", ".0")]

# An HTML character reference: a decimal or hexadecimal code point, or a name.
_REFERENCE = r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[a-zA-Z][a-zA-Z0-9]*);"
#: All names and their characters as one text: a map built from it is folded into a
#: constant, where thousands of single literals take seconds to plan.
_NAMED = "\x01".join(f"{name[:-1]}\x02{text}" for name, text in html5.items() if name.endswith(";"))


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def in_one_step(*columns: Column) -> Column:
    """To select the given columns such that later filters on them use their values.
    Spark moves a filter below plain columns and computes them anew there, once for
    each mention; for what is read from whole documents that is most of the work."""
    return F.inline(F.array(F.struct(*columns)))


def round2(x) -> Column:
    """Two decimals, halves to even on the scaled double: rint(x * 100) / 100."""
    return F.rint(_c(x) * F.lit(100.0)) / F.lit(100.0)


def pct(n, d) -> Column:
    """n / d * 100 as a double, NULL when d is 0 or NULL."""
    return F.try_divide(_c(n).cast("double"), _c(d).cast("double")) * F.lit(100.0)


def strip_ws(x) -> Column:
    """Remove all outer white space, Unicode spaces included (trim() keeps tabs)."""
    return F.regexp_replace(_c(x), F.lit(r"(?U)^\s+|\s+$"), F.lit(""))


def _code_point(number: Column) -> Column:
    """The character of a code point; U+FFFD where there is none."""
    valid = number.between(1, 0xD7FF) | number.between(0xE000, 0x10FFFF)
    return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32")).otherwise(F.lit("\ufffd"))


def html_unescape(x) -> Column:
    """Decode every character reference that ends in a semicolon, each once
    ('&amp;lt;' becomes '&lt;'); unknown names stay as they are."""
    text = _c(x)
    names = F.str_to_map(F.lit(_NAMED), F.lit("\x01"), F.lit("\x02"))

    def decoded(part: Column) -> Column:
        end = F.instr(part, ";")
        name = F.substring(part, F.lit(2), end - 2)
        number = F.when(
            name.rlike("^#[xX]"), F.conv(F.substring(name, F.lit(3), end), 16, 10)
        ).otherwise(F.substring(name, F.lit(2), end))
        char = F.when(name.startswith("#"), _code_point(F.coalesce(number.try_cast("long"), F.lit(0))))
        char = char.when(name == "amp", F.lit("&")).otherwise(F.try_element_at(names, name))
        return F.when(part.rlike("^" + _REFERENCE), F.concat(F.coalesce(char, F.concat(F.lit("&"), name, F.lit(";"))), F.substring(part, end + 1, F.length(part)))).otherwise(part)

    pieces = F.split(text, f"(?={_REFERENCE})")
    return F.when(text.contains("&"), F.array_join(F.transform(pieces, decoded), "")).otherwise(text)


def html_text(inner) -> Column:
    """Descendant text of an element's inner HTML: tags dropped, references
    decoded, outer white space removed."""
    no_tags = F.regexp_replace(_c(inner), F.lit(r"<[^>]*>"), F.lit(""))
    return strip_ws(html_unescape(no_tags))


def digits_to_int(text) -> Column:
    """Keep the digits of a text; NULL when there are none (or too many for INT)."""
    d = F.regexp_replace(_c(text), F.lit(r"[^0-9]"), F.lit(""))
    return F.when(d != F.lit(""), d.try_cast("int"))


def inning_value(text) -> Column:
    """Stored inning text to an integer: a decimal number truncated ('1.0' -> 1);
    'Pending', NULL, empty or other text -> NULL."""
    t = strip_ws(_c(text))
    is_num = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    number = F.when(is_num, t.try_cast("decimal(38,10)").try_cast("int"))
    digit = F.substring(_c(text), 1, 1)  # nearly all innings are one digit, or one and ".0"
    return F.when(_c(text).isin(*_DIGITS), digit.try_cast("int")).when(_c(text) != PENDING, number)


def fireball_tier(prob) -> Column:
    """Tier 0-5 of a probability; NULL (and NaN turned NULL on read) is tier 0."""
    p = _c(prob)
    expr = F.when(p.isNull(), F.lit(0))
    for tier, cut in TIER_CUTS:
        expr = expr.when(p >= F.lit(cut), F.lit(tier))
    return expr.otherwise(F.lit(0))


def fireball_rating(tier) -> Column:
    t = _c(tier)
    return F.when(t > 0, F.repeat(F.lit(FIRE), t)).otherwise(F.lit("no value"))


def confidence_label(tier, pick_is_hit) -> Column:
    """Strong: tier 3-5 and HIT pick; Medium: tier 2 and HIT; Caution: tier 2-5
    and MISS; Weak: tier 0-1."""
    t, hit = _c(tier), _c(pick_is_hit)
    return (
        F.when(t <= 1, F.lit("Weak"))
        .when(hit & (t >= 3), F.lit("Strong"))
        .when(hit & (t == 2), F.lit("Medium"))
        .otherwise(F.lit("Caution"))
    )


def label_order(label) -> Column:
    """1 for Strong .. 4 for Weak (display order)."""
    return F.array_position(F.array(*[F.lit(x) for x in LABELS]), _c(label)).cast("int")


def pick_result(prediction) -> Column:
    return F.when(_c(prediction) == 1, F.lit(HIT)).otherwise(F.lit(MISS))


def record_text(wins, losses, win_pct) -> Column:
    """'<w> Wins / <l> Losses (<pct, 2 decimals, halves to even>% Win Rate)'."""
    return F.format_string("%d Wins / %d Losses (%.2f%% Win Rate)", _c(wins), _c(losses), round2(win_pct))


def stable_unit(seed: int, *cols) -> Column:
    """A number in [0, 1) that depends only on the seed and the given values, so
    a split made with it ignores row order and partitioning."""
    h = F.xxhash64(F.lit(seed), *[_c(c) for c in cols])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30))

"""Column expressions for review text.

Every helper takes and returns a :class:`~pyspark.sql.Column`, so the rules run
inside the JVM (regular expressions, higher-order functions) and serve batch
and streaming plans alike.  Null input gives null output throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII word characters and the six ASCII whitespace characters (Java's \s).
WORD_CLASS = "A-Za-z0-9_"
ASCII_SPACE_CLASS = " \\t\\n\\x0B\\f\\r"
# Unicode White_Space plus the information separators U+001C..U+001F: the
# characters at which Python's str.split() breaks text.
TOKEN_PATTERN = "(?U)[^\\s\\x1c-\\x1f]+"

# Stop words dropped from review text, in alphabetical order.  Negations such
# as "not" are deliberately absent.
STOP_WORDS = (
    "a", "an", "and", "as", "at", "by", "for", "from", "in", "is", "it",
    "of", "on", "or", "that", "the", "this", "to", "was", "which", "with",
)

# Boilerplate removed from product-variant text.
SKU_BOILERPLATE = ("color", "family")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bind(value: Column | str, fn) -> Column:
    """``fn(v)`` where ``v`` is ``value`` evaluated once.

    Rules that use their input several times (a test and two branches, say)
    would otherwise copy a large input expression into each use; binding it
    to a lambda variable keeps one evaluation per row.
    """
    return F.element_at(F.transform(F.array(_col(value)), fn), 1)


def lowercase(c: Column | str) -> Column:
    """Unicode lower-case mapping of every character."""
    return F.lower(_col(c))


def strip_numeric_words(c: Column | str) -> Column:
    """Delete each maximal run of ASCII word characters that holds a digit.

    Words without one are matched too, and put back, so that none is searched again from each of its letters.
    """
    words = "([A-Za-z_]++(?![0-9]))|[A-Za-z_]*+[0-9]\\w*+"
    return bind(c, lambda text: F.when(text.rlike("[0-9]"), F.regexp_replace(text, words, "$1")).otherwise(text))


def strip_punctuation(c: Column | str) -> Column:
    """Inner underscores, then every non-word, non-space code point, to spaces.

    The underscore comes first in its pattern: looking back from every character takes
    longer than all other rules together.
    """
    inner_underscore = F.regexp_replace(_col(c), "_(?<=\\w_)(?=\\w)", " ")
    return F.regexp_replace(inner_underscore, "[^\\w\\s]", " ")


def collapse_spaces(c: Column | str) -> Column:
    """Each run of ASCII whitespace becomes one space; edge spaces go."""
    return F.trim(F.regexp_replace(_col(c), f"[{ASCII_SPACE_CLASS}]+", " "))


def strip_sku_boilerplate(c: Column | str, terms: Sequence[str] = SKU_BOILERPLATE) -> Column:
    """Delete the case-sensitive substrings ``terms`` anywhere, then tidy spaces."""
    pattern = "|".join(_quote(t) for t in terms)
    return collapse_spaces(F.regexp_replace(_col(c), pattern, ""))


def normalize_sku(c: Column | str) -> Column:
    """Variant text to lower-case words separated by single spaces."""
    return strip_sku_boilerplate(strip_punctuation(lowercase(c)))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and newlines stay."""
    return F.trim(_col(c))


def split_tokens(c: Column | str) -> Column:
    """Tokens at runs of Unicode whitespace, as Python's ``str.split()``."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def remove_stop_words(c: Column | str, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Drop stop words ignoring case; survivors keep case, joined by one space."""
    stops = F.array(*[F.lit(w.lower()) for w in stop_words])
    kept = F.filter(split_tokens(c), lambda t: ~F.array_contains(stops, F.lower(t)))
    return F.array_join(kept, " ")


def map_literal(pairs: Mapping[str, str]) -> Column:
    """A ``MAP<STRING, STRING>`` literal; empty mappings give an empty map."""
    if not pairs:
        return F.create_map().cast("map<string,string>")
    keys = F.array(*[F.lit(k) for k in pairs])
    values = F.array(*[F.lit(v) for v in pairs.values()])
    return F.map_from_arrays(keys, values)


def replace_tokens(tokens: Column, lookup: Column) -> Column:
    """Replace each array element found as a key of ``lookup`` (exact match)."""
    return F.transform(tokens, lambda t: F.coalesce(F.try_element_at(lookup, t), t))


def expand_abbreviations(c: Column | str, lookup: Column) -> Column:
    """Whole-token replacement from a shorthand map, joined by single spaces."""
    return F.array_join(replace_tokens(split_tokens(c), lookup), " ")


def map_emoji(c: Column | str, ordered_pairs: Sequence[tuple[str, str]] | Column) -> Column:
    """Apply literal replacements in order, then delete every non-ASCII character.

    The pairs may also be an array column of structs with ``emoji`` and
    ``replacement``.  Pure-ASCII text skips the replacement loop entirely.
    """
    listed = isinstance(ordered_pairs, Column)
    entries = ordered_pairs if listed else F.array(
        *[F.struct(F.lit(e).alias("emoji"), F.lit(r).alias("replacement")) for e, r in ordered_pairs]
    )
    non_ascii = "[^\\x00-\\x7F]"

    def apply(text: Column) -> Column:
        replaced = text
        if listed or ordered_pairs:
            replaced = F.aggregate(
                entries, text, lambda acc, x: F.replace(acc, x["emoji"], x["replacement"])
            )
        return F.when(text.rlike(non_ascii), F.regexp_replace(replaced, non_ascii, "")).otherwise(text)

    return bind(c, apply)


def tokenize(c: Column | str) -> Column:
    """Lower-case, then split at every single ASCII whitespace character.

    Leading and inner empty tokens are kept and trailing ones dropped; text
    without any separator (including ``''``) is one token.
    """
    def trim_trailing(parts: Column) -> Column:
        from_end = F.array_position(F.transform(F.reverse(parts), lambda t: t != ""), True)
        keep = F.size(parts) - from_end + 1
        return (
            F.when((F.size(parts) <= 1) | (F.element_at(parts, -1) != ""), parts)
            .when(from_end == 0, F.array().cast("array<string>"))
            .otherwise(F.slice(parts, 1, keep))
        )

    return bind(F.split(F.lower(_col(c)), f"[{ASCII_SPACE_CLASS}]", -1), trim_trailing)


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 hex digest of the columns' values; null and the text "null" differ."""
    return F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in columns])), 256)


def _quote(literal: str) -> str:
    """Java regex quoting of a literal."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"

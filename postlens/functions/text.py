"""Column expressions for post text: the eight cleaning steps and extraction.

All patterns are Java regular expressions evaluated inside the JVM, so they run
in whole-stage generated code with no Python involved. A "word character" is a
Unicode letter, mark, decimal digit or connector punctuation (such as ``_``);
white space is the Unicode White_Space property (so U+3000 and tabs count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.dictionaries import collect_bounded

WORD_CHAR = r"[\p{L}\p{M}\p{Nd}\p{Pc}]"
# '#' followed by a maximal run of word characters; group 1 is the tag.
HASHTAG_PATTERN = "#(" + WORD_CHAR + "+)"
# '@' followed by a maximal run of word characters, '@' included.
MENTION_PATTERN = "@" + WORD_CHAR + "+"
NON_SPACE = r"[^\p{IsWhite_Space}]"
# A web address: a scheme or 'www.' and everything up to the next white space.
URL_PATTERN = r"https?://" + NON_SPACE + r"+|www\." + NON_SPACE + "+"
# Anything that is neither alphabetic, a decimal digit nor white space.
NON_ALNUM_PATTERN = r"[^\p{IsAlphabetic}\p{Nd}\p{IsWhite_Space}]"
WHITESPACE_RUN = r"\p{IsWhite_Space}+"

# Emoji replacements are inlined into the cleaning expression; Unicode defines
# a few thousand emoji, so a larger table is rejected rather than inlined.
MAX_EMOJI_ENTRIES = 20_000
# Letters of most scripts come before this code point, arrows, signs and emoji after it.
_FIRST_SYMBOL = 0x2190


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_text(c: Column | str) -> Column:
    """Null text becomes ''; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(_col(c), F.lit("")))


def emoji_replacements(emoji_df: DataFrame) -> list[tuple[str, str]]:
    """(emoji, replacement) pairs from an emoji table with columns emoji, name.

    The replacement is the name with spaces turned into underscores, padded by
    one space on each side. Longer keys come first so a key that contains
    another key is replaced whole.
    """
    rows = collect_bounded(emoji_df.select("emoji", "name").where(F.col("emoji") != ""),
                           MAX_EMOJI_ENTRIES, "emoji table")
    pairs = [(r["emoji"], " " + r["name"].replace(" ", "_") + " ") for r in rows]
    return sorted(pairs, key=lambda p: (-len(p[0]), p[0]))


def _ranges(chars: set[str]) -> str:
    """Character ranges of a pattern that hold at least ``chars``.

    Symbols less than 256 code points apart share a range, as each range is tried on every character of a text.
    """
    found: list[list[int]] = []
    for x in sorted(map(ord, chars)):
        if found and found[-1][1] >= _FIRST_SYMBOL and x - found[-1][1] < 256:
            found[-1][1] = x
        else:
            found.append([x, x])
    return "".join(f"\\x{{{a:x}}}-\\x{{{b:x}}}" for a, b in found)


def emoji_to_words(c: Column | str, replacements: list[tuple[str, str]]) -> Column:
    """Replace each listed emoji, matched by exact code points, with its padded name.

    One pass whatever the number of emoji: the text is taken apart into emoji, longest first, and what lies
    between them, and joined again with the names. Splitting it would compile the pattern anew for every text.
    """
    if not replacements:
        return _col(c)
    quoted = lambda x: "\\Q" + x.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    first = _ranges({emoji[0] for emoji, _ in replacements})
    pattern = f"[^{first}]+|" + "|".join(quoted(emoji) for emoji, _ in replacements) + f"|[{first}]"
    names = F.create_map(*[F.lit(x) for pair in replacements for x in pair])
    pieces = F.regexp_extract_all(_col(c), F.lit(pattern), 0)
    return F.array_join(F.transform(pieces, lambda x: F.coalesce(F.element_at(names, x), x)), "")


def lowercase(c: Column | str) -> Column:
    """Lower-case each character by itself: no final sigma, and a dotted capital I stays one character."""
    return F.lower(F.replace(F.replace(_col(c), F.lit("Σ"), F.lit("σ")), F.lit("İ"), F.lit("i")))


def strip_urls(c: Column | str) -> Column:
    """Blank web addresses (http://, https:// or www. up to the next white space)."""
    return F.regexp_replace(_col(c), URL_PATTERN, " ")


def strip_mentions(c: Column | str) -> Column:
    """Blank each '@' followed by word characters."""
    return F.regexp_replace(_col(c), MENTION_PATTERN, " ")


def unwrap_hashtags(c: Column | str) -> Column:
    """Drop the '#' of each hashtag and keep its word, adding no space."""
    return F.regexp_replace(_col(c), HASHTAG_PATTERN, "$1")


def strip_punctuation(c: Column | str) -> Column:
    """Blank every character that is not alphabetic, a decimal digit or white space."""
    return F.regexp_replace(_col(c), NON_ALNUM_PATTERN, " ")


def squish_whitespace(c: Column | str) -> Column:
    """Collapse white-space runs to one space and trim both ends."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))


CLEANING_STEPS = ("repair_text", "emoji_to_words", "lowercase", "strip_urls", "strip_mentions",
                  "unwrap_hashtags", "strip_punctuation", "squish_whitespace")


def cleaning_chain(c: Column | str, replacements: list[tuple[str, str]]) -> list[tuple[str, Column]]:
    """Every cleaning step's output, in order, each applied to the previous one."""
    out = repair_text(c)
    chain = [("repair_text", out)]
    out = emoji_to_words(out, replacements)
    chain.append(("emoji_to_words", out))
    for name, step in (("lowercase", lowercase), ("strip_urls", strip_urls),
                       ("strip_mentions", strip_mentions), ("unwrap_hashtags", unwrap_hashtags),
                       ("strip_punctuation", strip_punctuation), ("squish_whitespace", squish_whitespace)):
        out = step(out)
        chain.append((name, out))
    return chain


def clean_text(c: Column | str, replacements: list[tuple[str, str]]) -> Column:
    """The full cleaning chain, in its fixed order, as one column expression."""
    return cleaning_chain(c, replacements)[-1][1]


def hashtags(c: Column | str) -> Column:
    """Array of hashtags in raw text, lower-cased, without '#', in text order."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(HASHTAG_PATTERN), 1), lambda t: F.lower(t))


def mentions(c: Column | str) -> Column:
    """Array of @mentions in raw text, '@' and case kept, in text order."""
    return F.regexp_extract_all(_col(c), F.lit(MENTION_PATTERN), 0)


def tokens(cleaned: Column | str) -> Column:
    """Words of cleaned text: split at single spaces with empty pieces removed."""
    return F.array_remove(F.split(_col(cleaned), " "), "")


def truncate_text(c: Column | str, width: int = 70) -> Column:
    """Text longer than ``width`` code points becomes its first width-3 and '...'."""
    col = _col(c)
    return F.when(F.char_length(col) > width,
                  F.concat(F.substring(col, 1, width - 3), F.lit("..."))).otherwise(col)


def valid_hashtag(c: Column | str) -> Column:
    """True when the tag is one optional '#' then 1 to 50 ASCII word characters."""
    return F.coalesce(_col(c).rlike(r"\A#?[A-Za-z0-9_]{1,50}\z"), F.lit(False))

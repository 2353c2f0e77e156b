"""Lexicon-based sentiment: three scoring methods, labels and the lexicon join.

Scores are computed per row from the row's own tokens with array
higher-order functions, so scoring a table is a narrow transformation: no
shuffle, no join, no Python worker, and no skew whatever the key distribution.
The caller's dictionaries (opinion words and valence shifters) become literal
lookup maps when their size, checked first, is within a bound; larger
dictionaries are joined to the distinct cleaned texts instead
(``add_score_by_join``), which gives the same scores.

Methods, each over the tokens of cleaned text (``p`` is a token's polarity):

* ``valence``: for each polar token, look 5 tokens back and 2 ahead. ``neg`` is
  the number of negators there modulo 2, ``amp``/``deamp`` count amplifiers and
  de-amplifiers, ``before``/``after`` count adversatives on each side.
  up = 0.8*amp*(1-neg) + 0.25*before, down = min(1, 0.8*(deamp + amp*neg) +
  0.25*after), contribution = p*(1+up-down)*(1-2*neg). The score is the sum
  divided by sqrt(token count). Contributions are summed as exact decimals.
* ``polarity``: m is the intensity of the preceding token when it is an
  amplifier or de-amplifier, else 1; the token is negated when the token just
  before it, or just before that modifier, is a negator. Its value is
  clamp(p*m), or -0.5*clamp(p/m) when negated (clamp to -1..1). The score is
  the mean value.
* ``lexicon``: the sum of p over the post's distinct words, with no context.

A post without polar tokens scores 0.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.functions.dictionaries import DictionaryTooLarge, collect_bounded, fits
from postlens.operators.trends import require_columns

METHODS = ("valence", "polarity", "lexicon")
DEFAULT_METHOD = "valence"
# Dictionaries up to these sizes, far above those of any language, are held in memory by
# the scoring expression; larger ones are joined to the distinct texts instead.
MAX_LEXICON_ENTRIES = 1_000_000
MAX_SHIFTER_ENTRIES = 1_000_000
_SUM_TYPE = "decimal(38,10)"

NEGATIVE, NEUTRAL, POSITIVE = "Negative", "Neutral", "Positive"


def check_method(method: str) -> str:
    """Validate a method name before any data is read."""
    if method not in METHODS:
        raise ValueError(f"unknown sentiment method {method!r}; expected one of {', '.join(METHODS)}")
    return method


def sentiment_label(score: Column | str) -> Column:
    """Negative below -0.1, Neutral in [-0.1, 0.1), Positive from 0.1; null for null or NaN."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s.isNull() | F.isnan(s), F.lit(None).cast("string"))
            .when(s < -0.1, F.lit(NEGATIVE))
            .when(s < 0.1, F.lit(NEUTRAL))
            .otherwise(F.lit(POSITIVE)))


def round_score(score: Column | str, places: int = 3) -> Column:
    """Round half-even on the shortest decimal form of the value; null stays null."""
    s = F.col(score) if isinstance(score, str) else score
    return F.bround(s, places)


class Dictionaries:
    """Opinion words and valence shifters as literal lookup maps (size-checked)."""

    def __init__(self, lexicon_df: DataFrame, shifters_df: DataFrame | None = None):
        lex = collect_bounded(lexicon_df.select("word", "polarity").where(F.col("word").isNotNull()),
                              MAX_LEXICON_ENTRIES, "opinion-word table")
        self.polarity = {r["word"]: Decimal(r["polarity"]) for r in lex if r["polarity"] is not None}
        self.kind: dict[str, str] = {}
        self.intensity: dict[str, float] = {}
        if shifters_df is not None:
            rows = collect_bounded(shifters_df.select("word", "kind", "intensity").where(F.col("word").isNotNull()),
                                   MAX_SHIFTER_ENTRIES, "valence-shifter table")
            for r in rows:
                self.kind[r["word"]] = r["kind"]
                if r["intensity"] is not None:
                    self.intensity[r["word"]] = float(r["intensity"])

    @staticmethod
    def _lookup(values: dict, value_type: str) -> Callable[[Column], Column]:
        """The value of a word, or null.

        Spark searches a map from start to end, so the words are dealt to many small maps by
        checksum. They travel as one JSON literal, which is parsed once, when the query is planned.
        """
        buckets: list[dict] = [{} for _ in range(1 << len(values).bit_length())]
        for word, value in values.items():
            buckets[zlib.crc32(word.encode()) % len(buckets)][word] = float(value) if isinstance(value, Decimal) else value
        table = F.from_json(F.lit(json.dumps(buckets)), f"array<map<string,{value_type}>>")
        return lambda word: F.try_element_at(F.get(table, F.pmod(F.crc32(word), F.lit(len(buckets))).cast("int")), word)

    def polarity_of(self) -> Callable[[Column], Column]:
        return self._lookup(self.polarity, "decimal(4,2)")

    def kind_of(self) -> Callable[[Column], Column]:
        return self._lookup(self.kind, "string")

    def intensity_of(self) -> Callable[[Column], Column]:
        return self._lookup(self.intensity, "double")


def _count(arr: Column, kind: str) -> Column:
    return F.size(F.filter(arr, lambda k: k == F.lit(kind)))


def _dec(v: str) -> Column:
    return F.lit(Decimal(v))


def _valence(tok: Column, pol: Column, kinds: Column) -> Column:
    def contribution(p: Column, i: Column) -> Column:
        before = F.slice(kinds, F.greatest(i - 4, F.lit(1)), i - F.greatest(i - 5, F.lit(0)))
        after = F.slice(kinds, i + 2, F.lit(2))
        neg = (_count(before, "negator") + _count(after, "negator")) % 2
        amp = _count(before, "amplifier") + _count(after, "amplifier")
        deamp = _count(before, "de-amplifier") + _count(after, "de-amplifier")
        up = _dec("0.8") * amp * (1 - neg) + _dec("0.25") * _count(before, "adversative")
        down = F.least(_dec("1"), _dec("0.8") * (deamp + amp * neg) + _dec("0.25") * _count(after, "adversative"))
        return (p * (1 + up - down) * (1 - 2 * neg)).cast(_SUM_TYPE)

    total = F.aggregate(F.transform(pol, contribution), F.lit(0).cast(_SUM_TYPE),
                        lambda acc, c: (acc + F.coalesce(c, F.lit(0).cast(_SUM_TYPE))).cast(_SUM_TYPE))
    n = F.size(tok)
    return F.when(n == 0, F.lit(0.0)).otherwise(total.cast("double") / F.sqrt(n.cast("double")))


def _polarity(pol: Column, kinds: Column, intens: Column) -> Column:
    def clamp(x: Column) -> Column:
        return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), x))

    def value(p: Column, i: Column) -> Column:
        k1 = F.get(kinds, i - 1)
        k2 = F.get(kinds, i - 2)
        is_mod = F.coalesce(k1.isin("amplifier", "de-amplifier"), F.lit(False))
        m = F.when(is_mod, F.coalesce(F.get(intens, i - 1), F.lit(1.0))).otherwise(F.lit(1.0))
        negated = F.coalesce(k1 == "negator", F.lit(False)) | (is_mod & F.coalesce(k2 == "negator", F.lit(False)))
        pd_ = p.cast("double")
        return F.when(p.isNull(), F.lit(None).cast("double")).when(
            negated, F.lit(-0.5) * clamp(pd_ / m)).otherwise(clamp(pd_ * m))

    values = F.filter(F.transform(pol, value), lambda v: v.isNotNull())
    n = F.size(values)
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(n == 0, F.lit(0.0)).otherwise(total / n)


def _lexicon(tok: Column, polarity: Callable[[Column], Column]) -> Column:
    pols = F.transform(F.array_distinct(tok), lambda t: polarity(t).cast(_SUM_TYPE))
    total = F.aggregate(pols, F.lit(0).cast(_SUM_TYPE),
                        lambda acc, p: (acc + F.coalesce(p, F.lit(0).cast(_SUM_TYPE))).cast(_SUM_TYPE))
    return total.cast("double")


def _score_arrays(tok: Column, pol: Column, kinds: Column, intens: Column, method: str) -> Column:
    if method == "valence":
        return _valence(tok, pol, kinds)
    if method == "polarity":
        return _polarity(pol, kinds, intens)
    pairs = F.array_distinct(F.arrays_zip(tok.alias("t"), pol.alias("p")))
    total = F.aggregate(pairs, F.lit(0).cast(_SUM_TYPE),
                        lambda acc, e: (acc + F.coalesce(e["p"].cast(_SUM_TYPE), F.lit(0).cast(_SUM_TYPE)))
                        .cast(_SUM_TYPE))
    return total.cast("double")


def add_score(df: DataFrame, dicts: "Dictionaries", method: str = DEFAULT_METHOD,
              cleaned_col: str = "cleaned", out_col: str = "sentiment_score") -> DataFrame:
    """Add a sentiment score computed from the row's cleaned text (literal lookup maps).

    Token, polarity and kind arrays are materialised once per row in their
    own projection, so each polar token's context lookups are constant-time.
    """
    check_method(method)
    require_columns(df, cleaned_col)
    polarity, kind, intensity = dicts.polarity_of(), dicts.kind_of(), dicts.intensity_of()
    staged = df.withColumn("_tok", tx.tokens(cleaned_col))
    if method == "lexicon":
        return staged.withColumn(out_col, _lexicon(F.col("_tok"), polarity)).drop("_tok")
    staged = (staged
              .withColumn("_pol", F.transform("_tok", lambda t: polarity(t)))
              .withColumn("_kind", F.transform("_tok", lambda t: kind(t)))
              .withColumn("_int", F.transform("_tok", lambda t: intensity(t))))
    scored = staged.withColumn(out_col, _score_arrays(F.col("_tok"), F.col("_pol"), F.col("_kind"),
                                                      F.col("_int"), method))
    return scored.drop("_tok", "_pol", "_kind", "_int")


def add_score_by_join(df: DataFrame, lexicon_df: DataFrame, shifters_df: DataFrame | None,
                      method: str = DEFAULT_METHOD, cleaned_col: str = "cleaned",
                      out_col: str = "sentiment_score") -> DataFrame:
    """Add a sentiment score with the dictionaries joined instead of inlined.

    For dictionaries too large to inline. A score depends only on the cleaned
    text, so each distinct text is tokenised once, its tokens are joined to
    the dictionaries (Spark chooses broadcast or shuffle joins by size), the
    token rows are gathered back into per-text arrays, and the scores are
    joined to the rows by text. Adaptive execution splits a hot text (the
    empty one, say) across tasks.
    """
    check_method(method)
    require_columns(df, cleaned_col)
    texts = df.select(F.col(cleaned_col).alias("_text")).distinct()
    toks = texts.select("_text", F.posexplode(tx.tokens("_text")).alias("_pos", "word"))
    lex = lexicon_df.select("word", F.col("polarity").cast("decimal(4,2)").alias("_p"))
    tagged = toks.join(lex, "word", "left")
    if shifters_df is not None:
        shi = shifters_df.select("word", F.col("kind").alias("_k"), F.col("intensity").cast("double").alias("_i"))
        tagged = tagged.join(shi, "word", "left")
    else:
        tagged = tagged.withColumn("_k", F.lit(None).cast("string")).withColumn("_i", F.lit(None).cast("double"))
    gathered = tagged.groupBy("_text").agg(
        F.array_sort(F.collect_list(F.struct("_pos", "word", "_p", "_k", "_i"))).alias("_e"))
    arrays = gathered.select(
        "_text",
        F.transform("_e", lambda e: e["word"]).alias("_tok"), F.transform("_e", lambda e: e["_p"]).alias("_pol"),
        F.transform("_e", lambda e: e["_k"]).alias("_kind"), F.transform("_e", lambda e: e["_i"]).alias("_int"))
    scores = arrays.select("_text", _score_arrays(F.col("_tok"), F.col("_pol"), F.col("_kind"), F.col("_int"),
                                                  method).alias("_score"))
    joined = df.join(scores, df[cleaned_col].eqNullSafe(scores["_text"]), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_score"), F.lit(0.0))).drop("_text", "_score")


def dictionaries_inline(lexicon_df: DataFrame, shifters_df: DataFrame | None) -> bool:
    """True when both dictionaries are small enough to become literal lookup maps."""
    return fits(lexicon_df, MAX_LEXICON_ENTRIES) and (shifters_df is None or fits(shifters_df, MAX_SHIFTER_ENTRIES))


def add_score_auto(df: DataFrame, lexicon_df: DataFrame, shifters_df: DataFrame | None,
                   method: str = DEFAULT_METHOD, cleaned_col: str = "cleaned") -> DataFrame:
    """Score with literal maps when the dictionaries are small, else by joining them."""
    check_method(method)
    try:
        dicts = Dictionaries(lexicon_df, shifters_df)
    except DictionaryTooLarge:
        return add_score_by_join(df, lexicon_df, shifters_df, method, cleaned_col)
    return add_score(df, dicts, method, cleaned_col)


def score_posts(posts: DataFrame, emoji_df: DataFrame, lexicon_df: DataFrame, shifters_df: DataFrame,
                method: str = DEFAULT_METHOD, text_col: str = "text") -> DataFrame:
    """Clean, score and label every row: adds cleaned, sentiment_score, sentiment_label.

    The method is validated before any dictionary or data is read.
    """
    check_method(method)
    require_columns(posts, text_col)
    cleaned = posts.withColumn("cleaned", tx.clean_text(text_col, tx.emoji_replacements(emoji_df)))
    scored = add_score_auto(cleaned, lexicon_df, shifters_df, method)
    return scored.withColumn("sentiment_label", sentiment_label("sentiment_score"))


MAX_BROADCAST_LEXICON = 1_000_000


def lexicon_join(tokens: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    """Each token with its lexicon polarity (null when unlisted); words are unique in the lexicon.

    The lexicon side is broadcast when its row count is within a checked
    bound; beyond it Spark's shuffle join takes over.
    """
    require_columns(tokens, "word")
    lex = lexicon_df.select("word", "polarity")
    side = F.broadcast(lex) if fits(lexicon_df, MAX_BROADCAST_LEXICON) else lex
    return tokens.join(side, on="word", how="left").select(*tokens.columns, "polarity")


def label_distribution(scored: DataFrame) -> DataFrame:
    """Rows per sentiment label; a null label is its own group."""
    require_columns(scored, "sentiment_label")
    return scored.groupBy("sentiment_label").agg(F.count(F.lit(1)).alias("posts"))

"""Judge texts by a table of thresholds on length, symbols, stop words and lines."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import session

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Languages whose texts are judged by their stop words, and the frequent function words of these.
LISTED = ("en", "fr", "de", "es")
STOP_WORDS = (
    "a", "and", "for", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to", "was", "with",
    "au", "avec", "de", "des", "du", "est", "et", "la", "le", "les", "ou", "par", "pas", "pour", "que", "qui", "un", "une",
    "auf", "das", "dem", "der", "die", "ein", "eine", "im", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "con", "del", "el", "en", "es", "las", "los", "no", "por", "se", "y",
)


class Rule(NamedTuple):
    """The range in which the ratio of two measured columns is fine."""

    name: str
    part: str
    whole: str
    least: float
    most: float
    languages: tuple[str, ...] = ()  #: all if empty


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2.0, 14.0),
    Rule("symbols_per_word", "n_symbols", "n_words", 0.0, 0.1),
    Rule("stop_word_share", "n_stop_words", "n_words", 0.02, 0.7, LISTED),
    Rule("repeated_line_share", "n_dup_lines", "n_lines", 0.0, 0.5),
)


def verdict(rules: tuple[Rule, ...], lang: Column) -> Column:
    """One condition for the whole table of rules; a ratio to nothing breaks its rule.

    A rule for some languages leaves texts in others, or of unknown language, alone.
    """
    language = F.lower(F.substring_index(lang, "-", 1))

    def fine(r: Rule) -> Column:
        holds = F.coalesce(F.try_divide(r.part, r.whole).between(r.least, r.most), F.lit(False))
        return holds | ~F.coalesce(language.isin(*r.languages), F.lit(False)) if r.languages else holds

    return reduce(lambda a, b: a & b, map(fine, rules), F.lit(True))


def measure(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that rules use to every document.

    ``n_words`` (runs without blanks), ``word_chars``, ``n_symbols``,
    ``n_lines``, ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_stop_words`` and ``n_repeat_words`` (words in three-word windows that
    the text holds twice or more).  Columns of the input with these names are
    replaced, and some with a leading underscore are an error.  A null text counts as empty and has no words.

    A window is sorted as one number: its hash, with its position in the low
    bits.  Equal windows then stand side by side, and their positions tell
    which words they cover, in one sort for a text of any length.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    filled = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    clashing = {"_words", "_lines", "_low", "_mask", "_windows", "_places"} & set(documents.columns)
    if clashing:
        raise ValueError(f"rename the input columns {sorted(clashing)}")
    out = documents.withColumns({"_words": words, "_lines": filled})
    w = F.col("_words")
    low = F.ceil(F.log2(F.size(w) + 1)).cast("int")
    windows = F.when(F.size(w) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(w) - 3),
        lambda i: F.call_function("shiftleft", F.xxhash64(w[i], w[i + 1], w[i + 2]), F.col("_low")).bitwiseOR(i.cast("long")),
    ))
    out = out.withColumn("_low", low).withColumn("_windows", F.sort_array(windows))
    s = F.col("_windows")
    same = lambda a, b: F.call_function("shiftright", a.bitwiseXOR(b), F.col("_low")) == 0
    twice = F.filter(s, lambda x, i: ((i > 0) & same(x, s[F.greatest(i - 1, F.lit(0))]))
                     | ((i < F.size(s) - 1) & same(x, s[F.least(i + 1, F.size(s) - 1)])))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_low")) - 1
    out = out.withColumn("_mask", mask).withColumn(
        "_places", F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(F.col("_mask")))))
    p = F.col("_places")
    covered = F.aggregate(
        F.zip_with(F.slice(p, 2, F.greatest(F.size(p), F.lit(1))), p, lambda b, a: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    return out.withColumns({
        "n_words": F.size(w).cast("long"),
        "word_chars": F.char_length(F.translate(text, BLANKS, "")).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_stop_words": F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    }).drop("_words", "_lines", "_low", "_mask", "_windows", "_places")


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept``.

    A text under 50 words, or with more than half of them in repeated windows,
    fails the base test.  Others are kept if every rule of the table holds.
    Without a language column, all languages are unknown.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    lang = F.col(lang_col) if lang_col in documents.columns else F.lit(None).cast("string")
    return measure(documents, text_col).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & verdict(rules, lang))


def documents_judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document and whether it is good enough to train on."""
    session.prepare(spark)
    judged = judge(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "n_stop_words", "n_lines")

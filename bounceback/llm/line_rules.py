"""Quality rules that filter a text line by line and reject it if too little remains.

All rules are row-level Spark SQL expressions, so they need no shuffle or Python worker.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
# Characters that are rare in prose but common in spam, markup and code.
NOISE_CHARACTER = r"[!#*$%&|<>{}^~\\]"
# Punctuation ending a sentence or lead-in, followed by any closing quotes and brackets.
SENTENCE_END = "[.!?:;…。！？؟।][\"'”’“»)\\]」]*$"
# Separator between menu or breadcrumb entries.
MENU_SEPARATOR = r" [|>»›•·/] "
# Lines that consist of one of these are links or buttons.
NAVIGATION_LABELS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)
# Short lines that contain one of these are notices or filler.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
# Both use (?i) because the first call to Spark's lower() can stall an executor for a minute.
NAVIGATION_LABEL = f"(?i)^[.!»› ]*(?:{'|'.join(NAVIGATION_LABELS)})[.!»› ]*$"
BOILERPLATE_PHRASE = f"(?i)(?:^|[^a-z])(?:{'|'.join(BOILERPLATE_PHRASES)})"

_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_END_CHARS = 8


@dataclass(frozen=True)
class LineRules:
    """Rule thresholds. The first three apply to lines and the rest to whole documents."""

    max_loud_percent: int = 15
    max_words_per_menu_entry: int = 4
    max_notice_words: int = 40
    max_lost_percent: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Remove lines that fail a rule and flag whether each document should be kept.

    Returns one row per input row, including duplicates and null ids, with ``doc_id`` and:

    - ``clean_text``: the lines that passed, including blank lines, in their original order.
    - ``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines``: removed lines,
      each counted under the first rule it failed; ``lost_chars``: their total length.
    - For the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank
      duplicates of an earlier line) and ``n_repeat_words`` (words in any repeated trigram);
      ``base_failed`` is true if the text is too short or too repetitive.
    - ``kept``: not ``base_failed``, and at most ``max_lost_percent`` of the text was removed.

    Null text is treated as empty, so it has no words and is not kept. Texts are processed without
    truncation, in O(n log n) time. Other input columns are ignored, regardless of name.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    tokenized = _compute_once(
        docs.select("doc_id", "text"),
        words=F.regexp_extract_all(text, F.lit(WORD), 0),
        lines=F.split(text, "\n"),
        n_symbols=F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
    )
    with_metrics = _compute_once(
        _compute_once(tokenized, windows=_hash_trigrams(F.col("words"))),
        n_words=F.size("words").cast("long"),
        word_chars=_total_length(F.col("words")),
        n_dup_lines=_count_duplicate_lines(F.col("lines")).cast("long"),
        n_repeat_words=_count_repeated_words(F.col("words"), F.col("windows")).cast(
            "long"
        ),
        judged=F.transform(
            "lines",
            lambda line: F.struct(
                line.alias("line"), first_failed_rule(line, rules).alias("rule")
            ),
        ),
    ).drop("text", "words", "lines", "windows")

    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    cleaned = with_metrics.withColumns(
        {
            "base_failed": (n_words < rules.min_words) | too_repetitive,
            "n_navigation_lines": _count_failing("navigation"),
            "n_boilerplate_lines": _count_failing("boilerplate"),
            "n_punctuation_lines": _count_failing("punctuation"),
            "lost_chars": _total_length(_filter_lines(lambda rule: rule.isNotNull())),
            "clean_text": F.array_join(_filter_lines(lambda rule: rule.isNull()), "\n"),
        }
    )
    removal_limit = rules.max_lost_percent * _total_length(F.col("judged.line"))
    should_keep = ~F.col("base_failed") & (100 * F.col("lost_chars") <= removal_limit)
    return cleaned.withColumn("kept", should_keep).drop("judged")


def first_failed_rule(line: Column, rules: LineRules = LineRules()) -> Column:
    """Return the name of the first rule ``line`` fails, or null if it passes all or is blank."""

    def evaluate_rules(content: Column) -> Column:
        n_words = F.regexp_count(content, F.lit(WORD))
        n_separators = F.regexp_count(content, F.lit(MENU_SEPARATOR))
        is_menu = (n_separators >= 2) & (
            n_words - n_separators
            <= rules.max_words_per_menu_entry * (n_separators + 1)
        )
        is_boilerplate = content.rlike(BOILERPLATE_PHRASE) & (
            n_words <= rules.max_notice_words
        )
        n_noise_chars = F.regexp_count(content, F.lit(NOISE_CHARACTER))
        is_noisy = 100 * (n_noise_chars - 1) > rules.max_loud_percent * F.length(
            content
        ).cast("long")
        has_sentence_end = F.right(content, F.lit(_SENTENCE_END_CHARS)).rlike(
            SENTENCE_END
        )
        return (
            F.when(content == "", None)
            .when(is_menu | content.rlike(NAVIGATION_LABEL), "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(~has_sentence_end | is_noisy, "punctuation")
        )

    return _let(F.btrim(line, F.lit(_WHITESPACE)), evaluate_rules)


def _count_duplicate_lines(lines: Column) -> Column:
    non_blank_lines = F.filter(lines, lambda line: line.rlike(WORD))
    return _let(
        non_blank_lines,
        lambda values: F.size(values) - F.size(F.array_distinct(values)),
    )


def _hash_trigrams(words: Column) -> Column:
    """Pack word trigrams into sorted longs: hash in the high 32 bits, start index in the low 32."""

    def pack(start: Column) -> Column:
        return F.shiftleft(
            F.hash(*_get_trigram(words, start)).cast("long"), 32
        ).bitwiseOR(start)

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    return F.when(F.size(words) > 3, F.sort_array(F.transform(starts, pack)))


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count words in repeated trigrams. Only trigrams sharing a hash are compared as strings."""

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        phrase = F.concat_ws(" ", *_get_trigram(words, start))
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        duplicates = F.filter(
            trigrams,
            lambda trigram, i: (trigram["phrase"] == F.get(trigrams, i - 1)["phrase"])
            | (trigram["phrase"] == F.get(trigrams, i + 1)["phrase"]),
        )
        spans = F.transform(
            duplicates["start"], lambda start: F.array(start, start + 1, start + 2)
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    match_indices = F.filter(
        F.sequence(F.lit(1), F.size(hashes) - 1),
        lambda i: F.shiftright(hashes[i].bitwiseXOR(hashes[i - 1]), 32) == 0,
    )
    matching_pairs = F.transform(
        match_indices, lambda i: F.array(hashes[i - 1], hashes[i])
    )
    candidates = F.sort_array(
        F.transform(F.array_distinct(F.flatten(matching_pairs)), unpack_trigram)
    )
    return F.when(hashes.isNotNull(), _let(candidates, count_covered_words)).otherwise(
        0
    )


def _get_trigram(words: Column, start: Column) -> list[Column]:
    return [words[start], words[start + 1], words[start + 2]]


def _filter_lines(predicate: Callable[[Column], Column]) -> Column:
    return F.filter("judged", lambda result: predicate(result["rule"]))["line"]


def _count_failing(rule_name: str) -> Column:
    return F.size(_filter_lines(lambda rule: rule == rule_name)).cast("long")


def _total_length(strings: Column) -> Column:
    return F.length(F.concat_ws("", strings)).cast("long")


def _compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns via a generator, as Spark would inline a projection into lambdas and filters."""
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(fields)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Spark would recompute it in a lambda."""
    return F.transform(F.array(value), body)[0]

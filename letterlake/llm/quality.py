"""Document quality rules: a table of thresholds, compiled into one projection of built-in functions."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterlake.llm.columns import (
    nest_input_columns,
    let,
    unnest_input_columns,
    sanitize_text,
)
from letterlake.llm.word_lists import STOP_WORDS

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦▪]\s"
ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*$"
REPEAT_WINDOW = 8

# Each ratio is the first count over the second, and 0 if the second is.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "letter_ratio": ("n_letters", "word_chars"),
    "capital_ratio": ("n_capitals", "n_letters"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_ratio": ("n_repeat_words", "n_words"),
    "stutter_ratio": ("n_stutter_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """A document passes if `measure`, a count or one of `RATIOS`, lies within the bounds. Both are included."""

    measure: str
    least: float | None = None
    most: float | None = None


BASE_RULES = (QualityRule("n_words", least=20), QualityRule("repeat_ratio", most=0.3))
PROSE_RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", least=3, most=10),
    QualityRule("symbol_ratio", most=0.1),
    QualityRule("letter_ratio", least=0.6),
    QualityRule("capital_ratio", most=0.3),
    QualityRule("stop_word_ratio", least=0.04),
    QualityRule("stutter_ratio", most=0.2),
    QualityRule("dup_line_ratio", most=0.4),
    QualityRule("bullet_line_ratio", most=0.9),
    QualityRule("ellipsis_line_ratio", most=0.3),
    QualityRule("words_per_line", least=3),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add the counts behind `RATIOS`, `failed_rules` (the measures out of bounds, in table order) and `kept`.

    A word is a run of anything but ASCII white space, and only lines with a word count. `n_repeat_words` are
    the words inside 8-word windows that occur more than once, `n_stutter_words` those equal to the word before.
    A null or empty text has all counts and ratios 0. A text of n words takes O(n log n) and is judged whole;
    repeated rows each get their verdict, and an empty table stays empty. Input columns named like a result are
    replaced. There is no shuffle and no Python.
    """

    def with_verdict(counts: Column) -> Column:
        broken = [F.when(~_passes_rule(counts, rule), rule.measure) for rule in rules]
        failed = F.array_compact(F.array(*broken).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    report = let(
        let(sanitize_text(text), lambda whole: _text_counts(whole, stop_words)),
        with_verdict,
    )
    judged = nest_input_columns(documents, report=report)
    return unnest_input_columns(
        judged,
        **{
            name: F.col("report")[name]
            for name in judged.schema["report"].dataType.names
        }
    )


def _passes_rule(counts: Column, rule: QualityRule) -> Column:
    if rule.measure in RATIOS:
        part, whole = RATIOS[rule.measure]
        value = counts[part] / F.greatest(counts[whole], F.lit(1))
    else:
        value = counts[rule.measure]
    bounds = ((operator.ge, rule.least), (operator.le, rule.most))
    return reduce(
        operator.and_,
        [holds(value, bound) for holds, bound in bounds if bound is not None],
        F.lit(True),
    )


def _text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    def characters(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def count(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        spelled = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": characters(SYMBOL_PATTERN),
            "n_letters": F.length(text) - characters(r"[^\p{L}\p{M}]+"),
            "n_capitals": characters(r"\p{Lu}+"),
            "n_stop_words": F.size(
                F.filter(spelled, lambda word: word.isin(*stop_words))
            ),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_stutter_words": F.size(
                F.filter(words, lambda word, at: word == F.get(words, at - 1))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
            ),
        }
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in counts.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    filled_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(F.struct(all_words.alias("words"), filled_lines.alias("lines")), count)


def _words_in_repeated_windows(words: Column) -> Column:
    """Sorting brings equal windows together. Most texts have none, which a hash set tells sooner."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry["window"].isin(
                F.get(ordered, at - 1)["window"], F.get(ordered, at + 1)["window"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        until_next = F.transform(
            starts,
            lambda start, at: F.least(
                F.get(starts, at + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(until_next, F.lit(0), lambda total, width: total + width)

    def count(windows: Column) -> Column:
        numbered = F.transform(
            windows,
            lambda window, at: F.struct(window.alias("window"), at.alias("start")),
        )
        starts = let(F.sort_array(numbered), repeated_starts)
        return F.when(
            F.size(F.array_distinct(windows)) == F.size(windows), 0
        ).otherwise(let(starts, covered))

    firsts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    all_windows = F.transform(
        firsts, lambda first: F.concat_ws(" ", F.slice(words, first, REPEAT_WINDOW))
    )
    return F.when(F.size(words) > REPEAT_WINDOW, let(all_windows, count)).otherwise(0)

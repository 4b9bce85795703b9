"""Detect licenses in text with ordered signature rules, using only Spark built-in functions and no shuffle.

1. Prefilter the rules by keyword, so that only those with a keyword in the text are run.
2. Run them on words tagged with their positions (`` the:0 mit:1 license:2``), so each match includes its own span.
3. Resolve overlapping matches in favour of the higher-priority rule kind. Within a kind, a match suppresses those
   it contains, and rule order breaks ties between identical spans.

The first two steps process the text in chunks. Tokenized text takes far more memory than the raw string, and a long
text as a whole would pass the keyword prefilter for most rules.
"""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.documents import split_text_chunks, alphanumeric_words
from spendcast.llm.license_rules import KEY_PHRASES, PHRASE, RULES, Rule

LONGEST_MATCH = 200

_PIECE_CHARACTERS = 2**13
_RULE = (
    "array<struct<rule_no int, label string, kind string, priority int, confidence double, "
    "keywords array<string>, regex string>>"
)
_MATCHES = (
    "array<struct<first_word long, last_word long, rule_no int, label string, kind string, priority int, "
    "confidence double>>"
)
_FOUND = ("label", "kind", "first_word", "last_word", "confidence")


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    key_phrases: Mapping[str, str] = KEY_PHRASES,
    longest_match: int = LONGEST_MATCH,
) -> DataFrame:
    """Scan each row for licenses and return ``doc_id, n_words, detections, phrases, labels, score``.

    ``detections`` holds the matches of ``rules`` left after overlap resolution. ``phrases`` holds every occurrence of
    the ``key_phrases``, which are never suppressed. Both are arrays of ``label, kind, first_word, last_word,
    confidence`` in text order, with zero-based word positions. ``labels`` holds the sorted, distinct labels from both,
    and ``score`` is their maximum confidence, or 0 if both are empty.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased, so punctuation, line breaks
    and comment markers do not affect matching. Null or empty text yields zero words and empty arrays.
    Text of any length is scanned in full, in chunks that overlap by ``longest_match`` words; increase it for custom
    rules that can match longer spans. Null ids and duplicate rows are preserved. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    phrase_rules = [
        Rule(PHRASE, label, max(phrase.split(), key=len), phrase)
        for phrase, label in key_phrases.items()
    ]
    all_rules = [*rules, *phrase_rules]

    def is_phrase(match: Column) -> Column:
        return match["rule_no"] >= len(rules)

    def select_output_fields(matches: Column) -> Column:
        return F.transform(
            matches,
            lambda match: F.struct(*(match[name].alias(name) for name in _FOUND)),
        )

    scanned_df = docs.select(
        F.col("doc_id").cast("long"), _scan_text(all_rules, longest_match).alias("scan")
    )
    matches_df = scanned_df.select("doc_id", "scan.n_words", "scan.matches")
    resolved_matches = _let(
        F.filter("matches", lambda match: ~is_phrase(match)),
        _resolve_overlapping_matches,
    )
    resolved_df = matches_df.select(
        "doc_id",
        "n_words",
        select_output_fields(
            F.filter(resolved_matches, lambda match: match["label"].isNotNull())
        ).alias("detections"),
        select_output_fields(F.filter("matches", is_phrase)).alias("phrases"),
    )
    labels, confidences = (
        F.concat(f"detections.{name}", f"phrases.{name}")
        for name in ("label", "confidence")
    )
    return resolved_df.withColumns(
        {
            "labels": F.sort_array(F.array_distinct(labels)),
            "score": F.coalesce(F.array_max(confidences), F.lit(0.0)),
        }
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda computed: func(computed))[0]


def _nested_literal(value: object, schema: str) -> Column:
    """Encode a nested value as a single literal instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _build_numbered_word_regex(rule: Rule) -> str:
    """Build the rule's regex for position-tagged words. Only key phrases allow self-overlapping matches."""
    pattern = rule.pattern.replace(" ", r"(?::\d+ )").replace("_", "[^ :]+")
    regex = rf"( (?:{pattern}):\d+)"
    return f"(?={regex})" if rule.kind == PHRASE else regex


def _scan_text(rules: Sequence[Rule], overlap: int) -> Column:
    """Return a struct of the text's ``n_words`` and all its ``matches``, sorted by start position.

    Each chunk is scanned together with the ``tail`` of preceding words. Any ``recent`` matches that start in that
    tail may have been truncated, so they are matched again. Those that end before it are appended to ``settled``,
    as one array per chunk.
    """

    def build_state(*fields: Column) -> Column:
        return F.struct(
            *(
                field.alias(name)
                for field, name in zip(fields, ("n_words", "tail", "settled", "recent"))
            )
        )

    def scan_chunk(state: Column, chunk: Column) -> Column:
        offset = state["n_words"] - F.size(state["tail"])
        recent = state["recent"]
        finalized_matches = F.filter(recent, lambda match: match["last_word"] < offset)
        boundary_matches = F.filter(
            recent,
            lambda match: offset.between(match["first_word"] + 1, match["last_word"]),
        )

        def update_state(words: Column) -> Column:
            tail = F.slice(
                words, F.greatest(F.size(words) + 1 - overlap, F.lit(1)), overlap
            )
            matches = _let(
                boundary_matches,
                lambda prev: F.concat(
                    prev, _find_rule_matches(words, offset, prev, rules)
                ),
            )
            return build_state(
                offset + F.size(words),
                tail,
                F.concat(state["settled"], F.array(finalized_matches)),
                matches,
            )

        return _let(F.concat(state["tail"], alphanumeric_words(chunk)), update_state)

    def finalize(state: Column) -> Column:
        matches = F.sort_array(F.concat(F.flatten(state["settled"]), state["recent"]))
        return F.struct(state["n_words"].alias("n_words"), matches.alias("matches"))

    empty_arrays = (
        F.array().cast(schema)
        for schema in ("array<string>", f"array<{_MATCHES}>", _MATCHES)
    )
    initial_state = build_state(F.lit(0).cast("long"), *empty_arrays)
    return F.aggregate(
        split_text_chunks(_PIECE_CHARACTERS), initial_state, scan_chunk, finalize
    )


def _find_rule_matches(
    words: Column, offset: Column, boundary_matches: Column, rules: Sequence[Rule]
) -> Column:
    """Return the matches of rules that pass the keyword prefilter, with word positions starting at ``offset``.

    ``boundary_matches`` are earlier matches that extend into ``words``. Each rule resumes after its own boundary match.
    """
    rule_records = [
        {
            "rule_no": rule_no,
            "label": rule.label,
            "keywords": rule.keywords.split(),
            "regex": _build_numbered_word_regex(rule),
        }
        | {
            "kind": rule.kind.name,
            "priority": rule.kind.priority,
            "confidence": rule.kind.confidence,
        }
        for rule_no, rule in enumerate(rules)
    ]
    keywords = _nested_literal(
        sorted({keyword for rule in rule_records for keyword in rule["keywords"]}),
        "array<string>",
    )

    def prefilter_rules(matched_keywords: Column) -> Column:
        return F.filter(
            _nested_literal(rule_records, _RULE),
            lambda rule: F.arrays_overlap(rule["keywords"], matched_keywords),
        )

    def parse_match(match: Column, rule: Column) -> Column:
        return F.struct(
            F.regexp_extract(match, r":(\d+)", 1).cast("long").alias("first_word"),
            F.substring_index(match, ":", -1).cast("long").alias("last_word"),
            *(
                rule[name].alias(name)
                for name in ("rule_no", "label", "kind", "priority", "confidence")
            ),
        )

    def get_remaining_text(text: Column, rule: Column) -> Column:
        def skip_match(remaining: Column, match: Column) -> Column:
            end_marker = F.format_string(":%s ", match["last_word"])
            return F.concat(
                F.lit(" "),
                F.split_part(F.concat(remaining, F.lit(" ")), end_marker, F.lit(-1)),
            )

        rule_matches = F.filter(
            boundary_matches,
            lambda match: (match["rule_no"] == rule["rule_no"])
            & (match["kind"] != PHRASE.name),
        )
        return F.aggregate(rule_matches, text, skip_match)

    def extract_matches(rule: Column, text: Column) -> Column:
        raw_matches = F.regexp_extract_all(
            get_remaining_text(text, rule), rule["regex"], 1
        )
        return F.transform(raw_matches, lambda match: parse_match(match, rule))

    def tag_with_position(word: Column, index: Column) -> Column:
        return F.concat(F.lit(" "), word, F.lit(":"), (offset + index).cast("string"))

    def apply_rules(matched_keywords: Column) -> Column:
        matches_by_rule = _let(
            F.array_join(F.transform(words, tag_with_position), ""),
            lambda text: F.transform(
                prefilter_rules(matched_keywords),
                lambda rule: extract_matches(rule, text),
            ),
        )
        return F.when(
            F.size(matched_keywords) > 0, F.flatten(matches_by_rule)
        ).otherwise(F.array())

    return _let(F.array_intersect(words, keywords), apply_rules)


def _beats(other: Column, match: Column) -> Column:
    overlaps = (other["first_word"] <= match["last_word"]) & (
        match["first_word"] <= other["last_word"]
    )
    contains = (other["first_word"] <= match["first_word"]) & (
        match["last_word"] <= other["last_word"]
    )
    is_longer = (
        other["last_word"] - other["first_word"]
        > match["last_word"] - match["first_word"]
    )
    wins_tiebreak = contains & (is_longer | (other["rule_no"] < match["rule_no"]))
    has_higher_priority = other["priority"] > match["priority"]
    return F.when(other["priority"] == match["priority"], wins_tiebreak).otherwise(
        overlaps & has_higher_priority
    )


def _resolve_overlapping_matches(matches: Column) -> Column:
    """Drop suppressed matches, comparing each only with its neighbours. Input must be sorted by start position."""

    def expand_window(radius: Column, _: Column) -> Column:
        overlapping = F.filter(
            matches,
            lambda match, i: F.get(matches, i + radius)["first_word"]
            <= match["last_word"],
        )
        return F.when(F.size(overlapping) > 0, 2 * radius).otherwise(radius)

    def drop_suppressed(radius: Column) -> Column:
        def should_keep(match: Column, i: Column) -> Column:
            neighbours = F.slice(
                matches, F.greatest(i + 2 - radius, F.lit(1)), 2 * radius - 1
            )
            return ~F.exists(neighbours, lambda other: _beats(other, match))

        return F.filter(matches, should_keep)

    # Double the window radius until no two matches that far apart in the array overlap.
    iterations = F.array_repeat(
        F.lit(0), F.ceil(F.log2(F.size(matches) + 1)).cast("int")
    )
    return F.aggregate(iterations, F.lit(1), expand_window, drop_suppressed)

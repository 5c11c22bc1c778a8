"""Fuzzy matching of short license notices in document text.

A phrase that allows k edits is split into k + 1 seeds, so any match must contain at least one
seed exactly. A single Aho-Corasick pass finds all seeds, and only the few words around each hit
are verified with the ``regex`` library's fuzzy matching.

Texts and phrases are normalised by lowercasing A-Z and joining their words with single spaces.
Every non-alphanumeric ASCII character is a word delimiter.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cashloom.llm.workers import ship_package_to_executors


class Notice(NamedTuple):
    """A license phrase and its label, matched within a Levenshtein distance of ``max_edits``."""

    phrase: str
    label: str
    max_edits: int = 0


# Common license names as written in notices. Short ones match exactly to avoid false positives.
CORE_NOTICES = (
    Notice("gnu general public license", "gpl", 3),
    Notice("apache license", "apache", 2),
    Notice("cc by", "cc-by"),
    Notice("mit license", "mit", 1),
)
ADDITIONAL_NOTICES = (
    Notice("gnu lesser general public license", "lgpl", 2),
    Notice("gnu affero general public license", "agpl", 2),
    Notice("gnu free documentation license", "gfdl", 3),
    Notice("mozilla public license", "mpl", 2),
    Notice("eclipse public license", "epl", 2),
    Notice("bsd license", "bsd", 1),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("cc by sa", "cc-by-sa"),
    Notice("cc by nc", "cc-by-nc"),
    Notice("cc by nd", "cc-by-nd"),
    Notice("public domain dedication", "cc0", 2),
    Notice("all rights reserved", "all-rights-reserved", 2),
)

WORD_PATTERN = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_WORD_CHAR_BYTES = {
    *(string.ascii_letters + string.digits).encode(),
    *range(0x80, 0x100),
}
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_CHAR_BYTES else ord(" ") for byte in range(0x100)
).lower()

MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
SCAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(MATCH_TYPE)}
)


def find_notices(
    docs: DataFrame, notices: Sequence[Notice] = CORE_NOTICES + ADDITIONAL_NOTICES
) -> DataFrame:
    """Find license notices in each document.

    Returns ``doc_id``, ``n_words``, ``matches``, sorted distinct ``labels``, and ``score``.

    A match spans whole words. It contains the notice's ``label`` and ``phrase``, the edit distance
    (``edits``), the zero-based index of its first ``word``, and ``start`` and ``end`` (exclusive)
    as code point offsets in the original text. All exact matches are returned. A fuzzy match is
    dropped if it overlaps a match of the same phrase with fewer edits, or with the same number of
    edits and an earlier position.

    The score is the highest similarity (1 - edits / phrase length) of any match, or 0 if there is
    none. Null and empty texts have no words. Each row is scanned independently, including
    duplicates. Other columns are ignored, and empty input produces empty output.
    """
    scanned = ship_package_to_executors(
        docs.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS BINARY) AS text"
        )
    ).mapInArrow(
        partial(_scan_batches, scanner=NoticeScanner(notices)),
        from_arrow_schema(SCAN_SCHEMA),
    )
    similarities = "transform(matches, found -> 1 - found.edits / length(found.phrase))"
    return scanned.selectExpr(
        "*",
        "sort_array(array_distinct(matches.label)) AS labels",
        f"coalesce(array_max({similarities}), 0) AS score",
    )


class _MatchSpan(NamedTuple):
    """A verified match, with offsets into the normalised text."""

    edits: int
    start: int
    end: int


class NoticeScanner:
    """Scans individual texts for a fixed list of notices."""

    def __init__(self, notices: Sequence[Notice]):
        if not notices:
            raise ValueError("There is no notice to search for")
        seed_index = defaultdict(list)
        for notice in notices:
            notice = notice._replace(
                phrase=b" ".join(_tokenize(notice.phrase.encode())).decode()
            )
            length, n_seeds = len(notice.phrase), notice.max_edits + 1
            if not 0 < n_seeds <= length:
                raise ValueError(f"{notice} needs more characters than edits")
            offsets = [length * seed // n_seeds for seed in range(n_seeds + 1)]
            for start, end in zip(offsets, offsets[1:]):
                seed_index[notice.phrase[start:end]].append((notice, end))
        self._seeds = ahocorasick.Automaton()
        for seed, entries in seed_index.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count of a UTF-8 text and its matches, ordered by position."""
        words = _tokenize(text)
        normalised = b" ".join([b"", *words, b""]).decode(errors="replace")
        spans_by_notice: dict[Notice, set[_MatchSpan]] = defaultdict(set)
        for end_index, entries in self._seeds.iter(normalised):
            for notice, seed_end in entries:
                for span in _iter_verified_matches(
                    normalised, notice, end_index + 1 - seed_end
                ):
                    spans_by_notice[notice].add(span)
        if not spans_by_notice:
            return len(words), []

        word_spans = [
            word.span() for word in WORD_PATTERN.finditer(text.decode(errors="replace"))
        ]
        normalised_starts = accumulate(
            (end - start + 1 for start, end in word_spans), initial=1
        )
        offset_to_word = {start: word for word, start in enumerate(normalised_starts)}
        matches = sorted(
            (
                offset_to_word[span.start],
                offset_to_word[span.end + 1] - 1,
                notice,
                span.edits,
            )
            for notice in spans_by_notice
            for span in _resolve_overlapping_matches(spans_by_notice[notice])
        )
        return len(words), [
            (
                notice.label,
                notice.phrase,
                edits,
                first,
                word_spans[first][0],
                word_spans[last][1],
            )
            for first, last, notice, edits in matches
        ]


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _iter_verified_matches(
    normalised: str, notice: Notice, expected_start: int
) -> Iterator[_MatchSpan]:
    """Yield the whole-word spans around a seed hit that are within the notice's edit limit."""
    phrase, _, max_edits = notice

    def find_spaces_near(position: int) -> list[int]:
        nearby = range(
            max(position - max_edits, 0), min(position + max_edits + 1, len(normalised))
        )
        return [offset for offset in nearby if normalised[offset] == " "]

    ends = find_spaces_near(expected_start + len(phrase))
    for space, end in product(find_spaces_near(expected_start - 1), ends):
        candidate = normalised[space + 1 : end]
        edits = max_edits + 1
        while edits > abs(len(candidate) - len(phrase)) and _is_within_edit_distance(
            phrase, edits - 1, candidate
        ):
            edits -= 1
        if edits <= max_edits:
            yield _MatchSpan(edits, space + 1, end)


def _is_within_edit_distance(phrase: str, max_edits: int, candidate: str) -> bool:
    # Normalised phrases contain only letters, digits and spaces, so no escaping is needed.
    return regex.fullmatch(f"(?:{phrase}){{e<={max_edits}}}", candidate) is not None


def _resolve_overlapping_matches(spans: set[_MatchSpan]) -> Iterator[_MatchSpan]:
    covered: set[int] = set()
    for span in sorted(spans):
        offsets = range(span.start, span.end)
        if not span.edits or covered.isdisjoint(offsets):
            covered.update(offsets)
            yield span


def _scan_batches(
    batches: Iterator[pa.RecordBatch], scanner: NoticeScanner
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [scanner.scan(text.as_py() or b"") for text in batch["text"]]
        n_words = [count for count, _ in results]
        matches = [doc_matches for _, doc_matches in results]
        yield pa.record_batch([batch["doc_id"], n_words, matches], schema=SCAN_SCHEMA)

"""Detect short license notices using fuzzy matching.

A notice that allows ``k`` edits is split into ``k + 1`` seeds. Each edit affects at most one seed, so every match
contains at least one exact seed. An Aho-Corasick automaton finds all seeds in a single pass, and bounded
edit-distance matching runs only on a small window around each hit. No shuffle is required.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, array_sort, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gaugeboard.llm.batches import apply_text_udf, sanitize_text
from gaugeboard.llm.words import LETTERS_AND_DIGITS, TokenizedTexts

_SCAN_SCHEMA = (
    "n_words LONG, matches ARRAY<STRUCT<label: STRING, phrase: STRING, edits: INT, similarity: DOUBLE, "
    "word: LONG, start: LONG, end: LONG, outdone: BOOLEAN>>"
)


@dataclass(frozen=True)
class LicenseNotice:
    """A lowercase, single-spaced phrase that identifies a license. Edit distance is measured in bytes."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self):
        if not regex.fullmatch(
            r"[0-9a-z\P{ASCII}]+( [0-9a-z\P{ASCII}]+)*", self.phrase
        ):
            raise ValueError(
                f"{self.phrase!r} must be lower-case words with one space between them"
            )
        if not 0 <= 2 * self.max_edits < len(self.phrase):
            raise ValueError(
                f"{self.phrase!r} cannot be told from other text with {self.max_edits} edits"
            )


# License names alone are too short for fuzzy matching, so they must match exactly.
LICENSE_NAMES = (
    LicenseNotice("mit", "mit license"),
    LicenseNotice("apache", "apache license"),
    LicenseNotice("gpl", "general public license"),
)

# Standard notice wording for common licenses.
COMMON_NOTICES = (
    *LICENSE_NAMES,
    LicenseNotice("mit", "under the mit license", 2),
    LicenseNotice("mit", "permission is hereby granted free of charge", 3),
    LicenseNotice("apache", "under the apache license", 2),
    LicenseNotice("apache", "apache license version 2 0", 2),
    LicenseNotice("gpl", "gnu general public license", 2),
    LicenseNotice("lgpl", "gnu lesser general public license", 2),
    LicenseNotice("agpl", "gnu affero general public license", 2),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 3),
    LicenseNotice("cc-by", "licensed under cc by", 1),
    LicenseNotice("cc-by", "creative commons attribution", 2),
    LicenseNotice("cc-by-sa", "licensed under cc by sa", 1),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike", 3),
    LicenseNotice("cc-by-nc", "licensed under cc by nc", 1),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial", 3),
    LicenseNotice("cc-by-nd", "licensed under cc by nd", 1),
    LicenseNotice("public-domain", "released into the public domain", 2),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
)


def scan_licenses(
    documents: DataFrame, notices: Sequence[LicenseNotice] = COMMON_NOTICES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, ``labels`` and ``score`` for every row.

    Words are sequences of ASCII letters, digits and non-ASCII characters. Matching ignores ASCII case and
    differences in word separators. Each match has the index of its first ``word`` and its code point offsets,
    ``start`` and ``end`` (exclusive), all zero-based. ``outdone`` flags a match superseded by a stronger overlapping
    one, as "CC BY" is by "CC BY-NC". ``labels`` lists the distinct labels of the remaining matches, and ``score``
    is the highest similarity (fraction of unedited characters) of any match.

    Null and empty texts have no words, no matches and a score of 0. Rows are scanned independently, so null IDs and
    duplicate rows are preserved. Other columns are ignored.
    """
    if not notices:
        raise ValueError("there is no notice to look for")
    result_type = to_arrow_type(DataType.fromDDL(_SCAN_SCHEMA))
    scan_col = apply_text_udf(
        lambda texts: pa.array(_Scanner(notices).scan(texts), result_type),
        _SCAN_SCHEMA,
        sanitize_text(),
    )
    best_matches = F.filter("matches", lambda match: ~match.outdone)
    return (
        documents.select("doc_id", scan_col.alias("scan"))
        .select("doc_id", "scan.*")
        .withColumns(
            {
                "labels": array_sort(array_distinct(best_matches["label"])),
                "score": coalesce(array_max("matches.similarity"), lit(0.0)),
            }
        )
    )


class _Match(NamedTuple):
    start: int
    end: int
    edits: int
    notice: LicenseNotice

    @property
    def strength(self) -> int:
        return len(self.notice.phrase) - 4 * self.edits


class _Scanner:
    """Searches normalized text for license notices, treating each byte as one character."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self.phrases = {
            notice: notice.phrase.encode().decode("latin-1") for notice in notices
        }
        seed_index = defaultdict(list)
        for notice, phrase in self.phrases.items():
            seed_bounds = [
                len(phrase) * i // (notice.max_edits + 1)
                for i in range(notice.max_edits + 2)
            ]
            for start, end in pairwise(seed_bounds):
                seed_index[phrase[start:end]].append((notice, end - 1))
        self.seeds = ahocorasick.Automaton()
        for seed, occurrences in seed_index.items():
            self.seeds.add_word(seed, occurrences)
        self.seeds.make_automaton()

    def scan(self, texts: pa.Array) -> list[dict]:
        words = TokenizedTexts(pc.ascii_lower(texts), LETTERS_AND_DIGITS)
        normalized, word_offsets = words.spaced()
        results = []
        for row, (start, end) in enumerate(
            pairwise(word_offsets[words.bounds].tolist())
        ):
            matches = sorted(
                self._search(normalized[start:end].decode("latin-1")),
                key=lambda match: match[:3],
            )
            match_records = (
                list(_locate_matches(matches, words, word_offsets, row))
                if matches
                else []
            )
            results.append({"n_words": words.counts[row], "matches": match_records})
        return results

    def _search(self, text: str) -> Iterator[_Match]:
        candidates = defaultdict(set)
        for end_in_text, occurrences in self.seeds.iter(text):
            for notice, end_in_phrase in occurrences:
                candidates[notice].add(end_in_text - end_in_phrase)
        for notice, starts in candidates.items():
            unique_matches = []
            for match in filter(
                None, (self._verify(text, notice, start) for start in sorted(starts))
            ):
                # Deduplicate: an insertion or deletion makes seeds of the same match yield slightly different starts.
                if (
                    unique_matches
                    and match.start - unique_matches[-1].start <= 2 * notice.max_edits
                ):
                    match = min(
                        unique_matches.pop(),
                        match,
                        key=lambda candidate: candidate.edits,
                    )
                unique_matches.append(match)
            yield from unique_matches

    def _verify(self, text: str, notice: LicenseNotice, start: int) -> _Match | None:
        phrase = self.phrases[notice]
        max_edits = notice.max_edits
        pattern = rf"(?b)(?<![^ ])(?=[^ ])(?:{phrase}){{e<={max_edits}}}(?<=[^ ])(?= )"
        match = regex.search(
            pattern,
            text,
            pos=max(start - max_edits, 0),
            endpos=start + len(phrase) + max_edits + 1,
        )
        return match and _Match(*match.span(), sum(match.fuzzy_counts), notice)


def _locate_matches(
    matches: list[_Match], words: TokenizedTexts, word_offsets: np.ndarray, row: int
) -> Iterator[dict]:
    """Map matches to offsets in the original text and flag superseded ones. ``matches`` must be sorted by start."""
    superseded = set()
    for i, match in enumerate(matches):
        for j in range(i + 1, len(matches)):
            if matches[j].start >= match.end:
                break
            if matches[j].strength != match.strength:
                superseded.add(i if match.strength < matches[j].strength else j)

    first_word = words.bounds[row]
    first_byte = words.byte_bounds[row]
    text_bytes = np.frombuffer(words.data, np.uint8)[
        first_byte : words.byte_bounds[row + 1]
    ]
    character_starts = first_byte + np.flatnonzero(text_bytes & 0xC0 != 0x80)
    for i, (start, end, edits, notice) in enumerate(matches):
        start_word, end_word = np.searchsorted(
            word_offsets, word_offsets[first_word] + np.array([start, end])
        )
        yield {
            "label": notice.label,
            "phrase": notice.phrase,
            "edits": edits,
            "similarity": 1 - edits / len(notice.phrase),
            "word": start_word - first_word,
            "start": np.searchsorted(character_starts, words.starts[start_word]),
            "end": np.searchsorted(character_starts, words.ends[end_word - 1]),
            "outdone": i in superseded,
        }

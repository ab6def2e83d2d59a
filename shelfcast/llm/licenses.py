"""License notice detection using conditional compression.

A text block containing a notice compresses better when that notice is used as the dictionary. Each
candidate block is compressed with every template as a zstandard raw dictionary, and the templates
are ranked by size reduction. Compression cannot distinguish version 2 from version 3 or detect an
inserted "not", so the top candidates are aligned with the block at the word level and the exact
differences determine the match.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfcast.functions.formulas import derive, aliased_exprs
from shelfcast.llm.license_templates import (
    CATEGORIES,
    LICENSE_CUE_PATTERN,
    DISTINGUISHING_WORDS,
    TEMPLATES,
    Template,
)

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W_]+")
_COMPRESSION_LEVEL = 9

# Characters of context on each side of a cue match. No template extends further from a cue.
_MARGIN = 200

_FINDINGS_SCHEMA = (
    "array<struct<start int, end int, license_id string, category string, confirmed boolean, "
    "reduction double, matched int, missing array<string>, added array<string>>>"
)


@dataclass(frozen=True)
class LicenseRules:
    """Scan settings: align the top ``winners`` templates and accept those within ``max_difference``."""

    templates: Sequence[Template] = TEMPLATES
    cues: str = LICENSE_CUE_PATTERN
    decisive_words: frozenset[str] = DISTINGUISHING_WORDS
    winners: int = 8
    max_difference: float = 0.2


DEFAULT_LICENSE_RULES = LicenseRules()


class Finding(NamedTuple):
    """A matched notice, its word diff, and bytes saved relative to the template's compressed size."""

    start: int
    end: int
    license_id: str
    category: str
    confirmed: bool
    reduction: float
    matched: int
    missing: list[str]
    added: list[str]

    @property
    def merit(self) -> tuple:
        """Sort key for overlapping findings, favoring the most matched words net of differences."""
        return (
            self.matched - len(self.missing) - len(self.added),
            self.confirmed,
            self.reduction,
        )


def align(
    template: Sequence[str], words: Sequence[str]
) -> tuple[int, int, list[str], list[str]]:
    """Return the span closest to ``template`` by edit distance, and the missing and added words."""
    positions = np.arange(len(words) + 1)
    word_array = np.array(words, object)
    costs = [np.zeros_like(positions)]
    for word in template:
        row = costs[-1] + 1
        row[1:] = np.minimum(row[1:], costs[-1][:-1] + (word_array != word))
        costs.append(np.minimum.accumulate(row - positions) + positions)

    template_pos = len(template)
    missing = []
    added = []
    word_pos = end = int(costs[-1].argmin())
    while template_pos:
        cost = costs[template_pos][word_pos]
        expected = template[template_pos - 1]
        if word_pos and expected == words[word_pos - 1]:
            template_pos = template_pos - 1
            word_pos = word_pos - 1
        elif cost == costs[template_pos - 1][word_pos] + 1:
            missing.append(expected)
            template_pos -= 1
        else:
            if cost != costs[template_pos][word_pos - 1] + 1:
                missing.append(expected)
                template_pos -= 1
            added.append(words[word_pos - 1])
            word_pos -= 1
    return word_pos, end, missing[::-1], added[::-1]


def _encode_words(words: Iterable[str]) -> bytes:
    # Pad the input because zstandard does not find matches in the last few bytes.
    return f" {' '.join(words)}{' ' * 12}".encode()


class _LicenseScanner:
    """Per-task scanner with one compressor per template and an LRU cache of block results."""

    def __init__(self, rules: LicenseRules) -> None:
        self.rules = rules
        self.cues = re.compile(rules.cues, re.ASCII)
        self.stride = 2 * max(len(template.text) for template in rules.templates)
        self.plain = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        self.wordings = [
            _WORD_PATTERN.findall(template.text.lower()) for template in rules.templates
        ]
        self.primed, self.sizes = [], []
        for template_bytes in map(_encode_words, self.wordings):
            zstd_dict = zstandard.ZstdCompressionDict(
                template_bytes, zstandard.DICT_TYPE_RAWCONTENT
            )
            self.primed.append(zstandard.ZstdCompressor(_COMPRESSION_LEVEL, zstd_dict))
            self.sizes.append(len(self.plain.compress(template_bytes)))
        self.best_fit = lru_cache(1024)(self._best_fit)

    def _best_fit(self, words: tuple[str, ...]) -> Finding | None:
        """Return the best match in a block, if any, with its span given as word indices."""
        block = _encode_words(words)
        conditional_sizes = np.array(
            [len(compressor.compress(block)) for compressor in self.primed]
        )
        reductions = (len(self.plain.compress(block)) - conditional_sizes) / self.sizes
        matches = []
        for index in np.argsort(-reductions, kind="stable")[: self.rules.winners]:
            template_words, (license_id, category, _) = (
                self.wordings[index],
                self.rules.templates[index],
            )
            start, end, missing, added = align(template_words, words)
            if max(len(missing), len(added)) <= self.rules.max_difference * len(
                template_words
            ):
                same_terms = self.rules.decisive_words.isdisjoint(missing + added)
                confirmed = same_terms and not any(
                    word[0].isdigit() for word in missing
                )
                match_details = (
                    reductions[index],
                    len(template_words) - len(missing),
                    missing,
                    added,
                )
                matches.append(
                    Finding(start, end, license_id, category, confirmed, *match_details)
                )
        return max(matches, key=lambda match: match.merit, default=None)

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield spans around cues, chunking long spans with overlap so each notice fits in a chunk."""
        spans: list[list[int]] = []
        for cue in self.cues.finditer(text):
            if not spans or cue.start() - _MARGIN > spans[-1][1]:
                spans.append([max(cue.start() - _MARGIN, 0), 0])
            spans[-1][1] = cue.end() + _MARGIN
        for span_start, span_end in spans:
            for start in range(
                span_start, max(span_end - self.stride, span_start + 1), self.stride
            ):
                yield start, min(start + 2 * self.stride, span_end)

    def scan(self, text: str) -> list[Finding]:
        """Return non-overlapping findings in order, rescanning the text on both sides of each match."""
        blocks, candidates = list(self._blocks(text)), []
        while blocks:
            start, end = blocks.pop()
            if not self.cues.search(text, start, end):
                continue
            words = list(_WORD_PATTERN.finditer(text, start, end))
            if match := self.best_fit(tuple(word[0].lower() for word in words)):
                match_start = words[match.start].start()
                match_end = words[match.end - 1].end()
                candidates.append(match._replace(start=match_start, end=match_end))
                blocks += [(start, match_start), (match_end, end)]
        covered, selected = np.zeros(len(text), bool), []
        for finding in sorted(candidates, key=lambda match: match.merit, reverse=True):
            if not covered[finding.start : finding.end].any():
                covered[finding.start : finding.end] = True
                selected.append(finding)
        return sorted(selected)


def scan_licenses(
    documents: DataFrame, rules: LicenseRules = DEFAULT_LICENSE_RULES
) -> DataFrame:
    """Return each document's confirmed ``licenses``, strictest ``category`` and all ``findings``.

    Each finding includes its span in code points, the size ``reduction``, and the ``missing`` and
    ``added`` words relative to its template, ignoring case and punctuation. A finding is
    ``confirmed`` unless a difference changes the license terms, in which case the document is
    flagged with ``needs_review``. An "all rights reserved" notice determines the category only if
    no license is granted. No shuffle is required, and only texts matching a cue leave the JVM.

    Null or empty texts have no findings and a null category. Long texts are not truncated. Ties
    resolve to the first template. Rows are processed independently, so null IDs and duplicate rows
    are preserved. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def find_notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(rules)
        for texts in batches:
            findings = [
                scanner.scan(text) if text else [] for text in texts.to_pylist()
            ]
            yield pa.array(findings, arrow_type)

    text = F.col("text").cast("string")
    candidate_text = F.when(text.rlike(rules.cues), F.make_valid_utf8(text))
    scanned_df = derive(
        documents.select("doc_id", find_notices(candidate_text).alias("findings")),
        confirmed="filter(findings, finding -> finding.confirmed)",
    )
    *licensed_categories, proprietary_category = CATEGORIES
    matched_categories = F.array_intersect(
        F.lit([*reversed(licensed_categories), proprietary_category]),
        "confirmed.category",
    )
    return scanned_df.select(
        "doc_id",
        *aliased_exprs(licenses="sort_array(array_distinct(confirmed.license_id))"),
        F.get(matched_categories, 0).alias("category"),
        *aliased_exprs(needs_review="size(confirmed) < size(findings)"),
        "findings",
    )

"""License detection using MinHash candidate retrieval and exact shingle verification."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkcast.errors import InputError
from rinkcast.llm.batches import with_computed_columns
from rinkcast.llm.documents import text_or_empty
from rinkcast.llm.license_templates import CATEGORIES, TEMPLATES, Template
from rinkcast.llm.window_minhash import WindowIndex, max_match_length

_WORD_PATTERN = re.compile(r"[^\W_]+")
_MATCH_TYPE = (
    "struct<license:string,category:string,containment:double,start:int,end:int>"
)

# Matches from the end of an ID in an SPDX expression through the next license or exception ID.
_NEXT_OPERAND = re.compile(
    r"(?:-only|-or-later|\+)?\)* (?:AND|OR|WITH) \(*(\w+(?:[.-]\w+)*)"
)

# Maximum distance in words between a license grant and its copyright notice.
_NOTICE_WORDS = 20


@dataclass(frozen=True)
class ScanSettings:
    """Shingling and LSH settings for license scanning.

    A passage matches if it contains at least `min_containment` of a template's distinct shingles.
    The number of bands is chosen so that even the weakest match is retrieved with probability
    `recall`.
    """

    shingle_words: int = 5
    min_containment: float = 0.8
    rows_per_band: int = 2
    recall: float = 0.9999


class _Passage(NamedTuple):
    """A word span `[first, end)` containing `n_shared` of a template's `n_shingles` shingles."""

    template: int
    n_shared: int
    n_shingles: int
    first: int
    end: int

    @property
    def containment(self) -> float:
        return self.n_shared / self.n_shingles

    @property
    def standing(self) -> tuple[int, ...]:
        """Sort key: highest count of matched minus missing shingles first, then longest span."""
        return (
            self.n_shingles - 2 * self.n_shared,
            self.first - self.end,
            self.template,
            self.first,
        )


class Match(NamedTuple):
    """A license detected at code point offsets `[start, end)`."""

    license: str
    category: str
    containment: float
    start: int
    end: int


class LicenseScanner:
    """Matches text against license templates, ignoring case, punctuation and line breaks."""

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        settings: ScanSettings = ScanSettings(),
    ) -> None:
        tokenized = [_tokenize(template.text) for template in templates]
        if not all(tokenized) or any(
            template.category not in CATEGORIES for template in templates
        ):
            raise InputError(
                f"a template needs words and one of the categories {CATEGORIES}"
            )
        self._templates = templates
        self._settings = settings
        self._categories = {
            template.license: template.category for template in templates
        }
        self._lengths = [min(settings.shingle_words, len(words)) for words in tokenized]
        self._shingles = list(map(_shingles, tokenized, self._lengths))
        self.index = WindowIndex(
            tokenized,
            settings.shingle_words,
            settings.min_containment,
            settings.rows_per_band,
            settings.recall,
        )

    def scan(self, text: str) -> list[Match]:
        """Return all license matches in `text`, ordered by start offset.

        Related licenses share most of their text, so only the best of any overlapping passages is
        kept, with ties going to the earlier template. "All rights reserved" near a license grant is
        treated as part of its copyright notice and is not reported separately.
        """
        words = _tokenize(text)
        candidates: dict[int, set[int]] = {}
        for template, start, end in self.index.candidates(words):
            margin = len(self._shingles[template])
            search_range = range(max(start - margin, 0), end + margin)
            candidates.setdefault(template, set()).update(search_range)
        passages = [
            p for entry in candidates.items() for p in self._passages(words, *entry)
        ]
        if not passages:
            return []

        selected = []
        is_covered = bytearray(len(words))
        in_grant = bytearray(len(words))
        for passage in sorted(passages, key=lambda p: p.standing):
            span = slice(passage.first, passage.end)
            if 1 not in is_covered[span]:
                selected.append(passage)
                is_covered[span] = b"\1" * (passage.end - passage.first)
                if self._templates[passage.template].category != "proprietary":
                    in_grant[span] = is_covered[span]

        word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        matches = []
        for passage in sorted(selected, key=lambda p: p.first):
            template = self._templates[passage.template]
            start = passage.first
            end = passage.end
            nearby_grant_mask = in_grant[
                max(start - _NOTICE_WORDS, 0) : end + _NOTICE_WORDS
            ]
            is_standalone = in_grant[start] or 1 not in nearby_grant_mask
            if is_standalone and (
                not matches or matches[-1].end <= word_spans[start][0]
            ):
                match_fields = (
                    passage.containment,
                    word_spans[start][0],
                    word_spans[end - 1][1],
                )
                matches.append(
                    Match(template.license, template.category, *match_fields)
                )
                matches += self._further_operands(text, matches[-1].end)
        return matches

    def _passages(
        self, words: list[str], template_id: int, starts: set[int]
    ) -> Iterator[_Passage]:
        """Slide a window over the shingles at `starts` and yield spans that meet `min_containment`.

        A span may exceed the template's length by the fraction of shingles allowed to be missing.
        Its first and last shingles must each occur only once within it.
        """
        length = self._lengths[template_id]
        template_shingles = set(self._shingles[template_id])
        max_span = max_match_length(
            len(self._shingles[template_id]), self._settings.min_containment
        )
        shingles = ((pos, tuple(words[pos : pos + length])) for pos in sorted(starts))
        hits = [
            (pos, shingle) for pos, shingle in shingles if shingle in template_shingles
        ]
        counts, left = Counter(), 0
        for pos, shingle in hits:
            counts[shingle] += 1
            while hits[left][0] <= pos - max_span or counts[hits[left][1]] > 1:
                counts[hits[left][1]] -= 1
                if not counts[hits[left][1]]:
                    del counts[hits[left][1]]
                left += 1
            passage = _Passage(
                template_id,
                len(counts),
                len(template_shingles),
                hits[left][0],
                pos + length,
            )
            if (
                counts[shingle] == 1
                and passage.containment >= self._settings.min_containment
            ):
                yield passage

    def _further_operands(self, text: str, end: int) -> Iterator[Match]:
        """Yield the known licenses in the rest of an SPDX expression, starting at offset `end`."""
        while operand := _NEXT_OPERAND.match(text, end):
            end = operand.end()
            spdx_id = operand[1].removesuffix("-only").removesuffix("-or-later")
            if spdx_id in self._categories:
                yield Match(spdx_id, self._categories[spdx_id], 1.0, *operand.span(1))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Add `license_matches`, `licenses` (sorted distinct names) and `license_category`.

    The category is the most restrictive one found, even for dual-licensed texts. Null and empty
    texts get no matches and a null category. Each text is scanned in full, row by row and without a
    shuffle; a task needs about 40 bytes of memory per byte of its longest text. Duplicate rows are
    preserved, as are existing columns unless they share an output column's name. Empty input
    returns no rows.
    """
    scanner = LicenseScanner(templates, settings)
    scanned = with_computed_columns(
        docs,
        text_or_empty(),
        lambda texts: [(scanner.scan(text),) for text in texts.to_pylist()],
        f"license_matches array<{_MATCH_TYPE}>",
    )
    categories = F.array_intersect(F.lit(list(CATEGORIES)), "license_matches.category")
    names = F.array_sort(F.array_distinct("license_matches.license"))
    return scanned.withColumns(
        {"licenses": names, "license_category": F.get(categories, 0)}
    )


def _tokenize(text: str) -> list[str]:
    return list(map(str.lower, _WORD_PATTERN.findall(text)))


def _shingles(words: Sequence[str], length: int) -> list[tuple[str, ...]]:
    return list(zip(*(words[offset:] for offset in range(length))))

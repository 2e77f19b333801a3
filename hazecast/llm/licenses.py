"""Licence detection with a word-level generalised suffix automaton.

Each text is streamed through a single automaton built from all phrases and templates, which gives the longest match
ending at each word. A phrase is reported wherever it is a suffix of that match. Sufficiently long matches are chained
in both text and template order, so notices are detected despite word substitutions, insertions and deletions.
"""

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from hazecast.functions.columns import ColumnOrName
from hazecast.llm import license_texts
from hazecast.llm.batches import map_texts
from hazecast.llm.suffix_automaton import ROOT, SuffixAutomaton
from hazecast.llm.words import Words, split_words

# Matches digits, lowercase ASCII letters and all non-ASCII characters.
_WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
# Limit the total words across phrases and templates, since the automaton is shipped to every task.
MAX_CATALOG_WORDS = 2**18

_FINDING_ARROW_TYPE = pa.struct(
    [
        ("label", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("coverage", pa.float64()),
    ]
)
_FINDINGS_SQL_TYPE = (
    "array<struct<label: string, start: long, end: long, coverage: double>>"
)


@dataclass(frozen=True)
class LicenseCatalog:
    """The (label, text) pairs to detect. `phrases` must match in full; `templates` need at least `min_coverage`.

    A chain consists of matches of at least `min_match` words, at most `max_gap` words apart in both text and template.
    """

    phrases: Sequence[tuple[str, str]] = license_texts.PHRASES
    templates: Sequence[tuple[str, str]] = license_texts.TEMPLATES
    min_match: int = 3
    max_gap: int = 12
    min_coverage: float = 0.85


class Finding(NamedTuple):
    label: str
    start: int
    end: int
    coverage: float


class _Match(NamedTuple):
    end: int
    template_end: int
    length: int


class _Chain(NamedTuple):
    covered: int
    start: int
    end: int
    template_end: int


def _tokenize_words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), _WORD_CHARACTER)


def _find_best_chains(matches: Sequence[_Match], max_gap: int) -> Iterator[_Chain]:
    """For each match against a single template, yield the highest-coverage chain ending at that match."""
    active_chains: deque[_Chain] = deque()
    for end, template_end, length in sorted(
        matches, key=lambda match: match.end - match.length
    ):
        while active_chains and active_chains[0].end < end - length - max_gap:
            active_chains.popleft()
        best = _Chain(length, end - length, end, template_end)
        for chain in active_chains:
            deltas = end - chain.end, template_end - chain.template_end
            if min(deltas) > 0 and max(deltas) - length <= max_gap:
                best = max(
                    best,
                    _Chain(
                        chain.covered + min(length, *deltas),
                        chain.start,
                        end,
                        template_end,
                    ),
                )
        active_chains.append(best)
        yield best


def _drop_overlapping_chains(chains: Sequence[_Chain]) -> list[_Chain]:
    """Keep only the highest-coverage chain where chains overlap in the text."""
    selected: list[_Chain] = []
    for chain in sorted(chains, key=lambda chain: chain.start):
        if selected and chain.start < selected[-1].end:
            selected[-1] = max(selected[-1], chain)
        else:
            selected.append(chain)
    return selected


class LicenseScanner:
    """Scans texts with a suffix automaton built from a catalog. Phrases are indexed first, followed by templates."""

    def __init__(self, catalog: LicenseCatalog):
        entries = [*catalog.phrases, *catalog.templates]
        words = _tokenize_words(pa.array([text for _, text in entries], pa.string()))
        self.catalog = catalog
        self.labels = [label for label, _ in entries]
        self.sizes = np.diff(words.bounds).tolist()
        if not all(self.sizes) or any(
            size < catalog.min_match for size in self.sizes[len(catalog.phrases) :]
        ):
            raise ValueError(
                f"A phrase needs a word, and a template {catalog.min_match}."
            )
        if sum(self.sizes) > MAX_CATALOG_WORDS:
            raise ValueError(
                f"The catalog has more than {MAX_CATALOG_WORDS} words. Scan for it in several parts."
            )
        encoded = words.strings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        sequences = [
            tokens.tolist()
            for tokens in np.split(encoded.indices.to_numpy(), words.bounds[1:-1])
        ]
        self.automaton = automaton = SuffixAutomaton(sequences)

        phrases_by_state = defaultdict(list)
        for phrase_id in range(len(catalog.phrases)):
            *_, (state, _) = automaton.matching_statistics(sequences[phrase_id])
            phrases_by_state[state].append(phrase_id)
        self.phrases_in = [
            [
                phrase_id
                for suffix in automaton.suffixes(state)
                for phrase_id in phrases_by_state.get(suffix, ())
            ]
            for state in range(len(automaton.moves))
        ]
        root_edges = automaton.moves[ROOT].items()
        self.pairs = np.array(
            [
                first << 32 | second
                for first, state in root_edges
                for second in automaton.moves[state]
            ]
        )

    def _stretches(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the text index, starting word offset and token ids of each span that may contain a match.

        A match cannot include a bigram that is absent from the catalog, so the scan can skip from one candidate span
        to the next.
        """
        tokens = (
            pc.index_in(words.strings(), self.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        continues_span = np.zeros(len(tokens) + 1, bool)
        bigram_ends = np.flatnonzero((tokens[:-1] >= 0) & (tokens[1:] >= 0)) + 1
        continues_span[bigram_ends] = np.isin(
            tokens[bigram_ends - 1] << 32 | tokens[bigram_ends], self.pairs
        )
        continues_span[words.bounds] = False
        offsets = np.flatnonzero(~continues_span)
        min_length = min([self.catalog.min_match, *self.sizes])
        candidates = np.flatnonzero(
            (np.diff(offsets) >= min_length) & (tokens[offsets[:-1]] >= 0)
        )
        text_indices = np.searchsorted(words.bounds, offsets[candidates], "right") - 1
        for text_index, start, end in zip(
            text_indices.tolist(),
            offsets[candidates].tolist(),
            offsets[candidates + 1].tolist(),
        ):
            yield text_index, start - int(words.bounds[text_index]), tokens[
                start:end
            ].tolist()

    def _phrases(
        self, span_start: int, match_stats: Sequence[tuple[int, int]]
    ) -> Iterator[Finding]:
        for end, (state, length) in enumerate(match_stats, span_start + 1):
            for phrase_id in self.phrases_in[state]:
                if self.sizes[phrase_id] <= length:
                    yield Finding(
                        self.labels[phrase_id], end - self.sizes[phrase_id], end, 1.0
                    )

    def _long_matches(
        self, span_start: int, match_stats: Sequence[tuple[int, int]]
    ) -> Iterator[tuple[int, _Match]]:
        """Yield the template's entry id and the match for each maximal exact match of at least `min_match` words."""
        automaton, previous_matches = self.automaton, {}
        for end, (state, length) in enumerate([*match_stats, (ROOT, 0)], span_start):
            current_matches: dict[tuple[int, int], int] = {}
            for suffix in automaton.suffixes(state):
                if (
                    match_length := min(length, automaton.longest[suffix])
                ) < self.catalog.min_match:
                    break
                for occurrence in automaton.ends[suffix]:
                    current_matches.setdefault(occurrence, match_length)
            for (entry_id, template_end), match_length in previous_matches.items():
                if (
                    entry_id >= len(self.catalog.phrases)
                    and (entry_id, template_end + 1) not in current_matches
                ):
                    yield entry_id, _Match(end, template_end, match_length)
            previous_matches = current_matches

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the word count, phrase findings and notice findings for each text in a batch."""
        words = _tokenize_words(texts)
        matches = defaultdict(list)
        phrases, notices = ([[] for _ in range(len(texts))] for _ in range(2))
        for text_index, span_start, tokens in self._stretches(words):
            match_stats = list(self.automaton.matching_statistics(tokens))
            phrases[text_index] += self._phrases(span_start, match_stats)
            if max(length for _, length in match_stats) >= self.catalog.min_match:
                for entry_id, match in self._long_matches(span_start, match_stats):
                    matches[text_index, entry_id].append(match)
        for (text_index, entry_id), template_matches in matches.items():
            chains = _find_best_chains(template_matches, self.catalog.max_gap)
            accepted = [
                chain
                for chain in chains
                if chain.covered / self.sizes[entry_id] >= self.catalog.min_coverage
            ]
            for covered, start, end, _ in _drop_overlapping_chains(accepted):
                notices[text_index].append(
                    Finding(
                        self.labels[entry_id],
                        start,
                        end,
                        covered / self.sizes[entry_id],
                    )
                )
        for findings in (*phrases, *notices):
            findings.sort(key=lambda finding: (finding.start, finding))
        columns = [
            pa.array(rows, pa.list_(_FINDING_ARROW_TYPE)) for rows in (phrases, notices)
        ]
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(words.bounds)), *columns],
            ["n_words", "phrases", "notices"],
        )


def scan_licenses(
    text: ColumnOrName, catalog: LicenseCatalog = LicenseCatalog()
) -> Column:
    """Return a struct of the word count (`n_words`), phrase matches (`phrases`) and template matches (`notices`).

    Each finding has a `label`, zero-based `start` and `end` word offsets, and the `coverage` of its phrase or template.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Null or empty texts have no words or findings. Texts are never truncated. Findings are sorted by start and label,
    and tied or overlapping findings are all kept unless they match the same template. The result depends only on the
    text.
    """
    scanner = LicenseScanner(catalog)
    return map_texts(
        text,
        lambda: scanner.scan,
        f"n_words long, phrases {_FINDINGS_SQL_TYPE}, notices {_FINDINGS_SQL_TYPE}",
    )

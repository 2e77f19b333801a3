"""URL filtering with glob rules, evaluated together in a single bit-parallel Shift-And automaton.

Each glob is assigned a bit range in a state vector of 64-bit words. A set bit means that the glob's prefix up to that
position has matched. Each URL character shifts the bits forward by one where it matches, and a star acts as a self-loop
on the preceding bit (Navarro and Raffinot, "Flexible Pattern Matching in Strings", 2002).
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.functions.columns import ColumnOrName
from hazecast.llm.arrays import lengths_to_offsets
from hazecast.llm.batches import map_texts, sanitize_text

ALLOW, BLOCK = "allow", "block"

# The rules are sent to every task. At this limit (one bit per glob character), they take 128 KiB per distinct character.
MAX_STATE_BITS = 2**20
_STATE_WORDS_PER_BATCH = 2**17

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_GLOB_ELEMENT = re.compile(r"\*+|\\.|.", re.DOTALL)


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns `verdict` to URLs whose canonical form (host and path) fully matches one of `globs`.

    In a glob, `?` matches one character and `*` matches any number of characters, both excluding `/`. `**` matches any
    sequence of characters, and a backslash escapes the next character.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]


def glob_rule(verdict: str, glob: str) -> UrlRule:
    return UrlRule(glob, verdict, (glob,))


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """Build a rule that matches URLs on `host` or its subdomains whose path starts with `path`."""
    name = (
        host.translate(str.maketrans(_ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())) + path
    )
    escaped = re.sub(r"[*?\\]", r"\\\g<0>", name)
    suffixes = ["**"] if path else ["", "/**"]
    return UrlRule(
        name,
        verdict,
        tuple(
            f"{prefix}{escaped}{suffix}" for prefix in ("", "*.") for suffix in suffixes
        ),
    )


# Block URLs that serve executables, archives or account pages rather than prose.
NON_TEXT_RULES = tuple(
    glob_rule(BLOCK, glob)
    for glob in (
        "*/**.exe",
        "*/**.apk",
        "*/**.iso",
        "*/**.zip",
        "**/wp-admin/**",
        "**/wp-login.php",
        "**/cgi-bin/**",
    )
)


class GlobAutomaton:
    """A vectorized matcher that finds the first matching glob for each string in a batch."""

    _OTHER, _SLASH = 0, 1

    def __init__(self, globs: Sequence[str]):
        symbols = {"/": self._SLASH}
        transitions = []
        start_bits = []
        accept_bits = []
        any_char_bits = []
        star_bits = []
        globstar_bits = []
        bit = -1
        for glob in globs:
            start_bits.append(bit := bit + 1)
            for element in _GLOB_ELEMENT.findall(glob):
                if element[0] == "*":
                    (star_bits if element == "*" else globstar_bits).append(bit)
                elif element == "?":
                    any_char_bits.append(bit := bit + 1)
                else:
                    transitions.append(
                        (
                            symbols.setdefault(element[-1], len(symbols) + 1),
                            bit := bit + 1,
                        )
                    )
            accept_bits.append(bit)
        if bit >= MAX_STATE_BITS:
            raise ValueError(
                f"The rules need more than {MAX_STATE_BITS} bits. Apply them in several groups."
            )

        self.words = max(bit, 0) // 64 + 1
        self._start, self._accept, self._lasts = (
            self._pack(start_bits),
            self._pack(accept_bits),
            np.array(accept_bits, np.int64),
        )
        self._advance = np.tile(self._pack(any_char_bits), (len(symbols) + 1, 1))
        self._advance[self._SLASH] = 0
        for symbol, target_bit in transitions:
            self._advance[symbol, target_bit // 64] |= np.uint64(1 << target_bit % 64)
        self._stay = np.stack(
            [self._pack(star_bits + globstar_bits), self._pack(globstar_bits)]
        )
        self._symbols = np.full(max(map(ord, symbols)) + 2, self._OTHER, np.int32)
        self._symbols[list(map(ord, symbols))] = list(symbols.values())

    def _pack(self, bits: list[int]) -> np.ndarray:
        flags = np.zeros(64 * self.words, bool)
        flags[bits] = True
        return np.packbits(flags, bitorder="little").view("<u8")

    def _run(self, strings: Sequence[str]) -> np.ndarray:
        """Return each string's final state. `strings` must be sorted longest first so that active rows form a prefix."""
        lengths = np.fromiter(map(len, strings), np.int64)
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        symbols = self._symbols.take(code_points, mode="clip")
        starts = lengths_to_offsets(lengths)[:-1]
        states = np.tile(self._start, (len(strings), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:num_active]
            symbol = symbols[starts[:num_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self._stay[(symbol == self._SLASH).view(np.uint8)]
            state |= shifted & self._advance[symbol]
        return states

    def first_matches(self, strings: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching glob for each string, or -1 if none matches."""
        order = np.argsort([-len(string) for string in strings], kind="stable")
        matches = np.full(len(strings), -1)
        batch_size = max(_STATE_WORDS_PER_BATCH // self.words, 1)
        for start in range(0, len(order), batch_size):
            batch_indices = order[start : start + batch_size]
            accepted = (
                self._run([strings[index] for index in batch_indices]) & self._accept
            )
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(batch_indices)), word_index]
            lowest_set_bit = 64 * word_index + np.bitwise_count(
                ~bits & bits - np.uint64(1)
            )
            matches[batch_indices] = np.where(
                bits != 0, np.searchsorted(self._lasts, lowest_set_bit), -1
            )
        return matches


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, and lowercase A-Z. Empty if there is no `://`."""
    return F.translate(
        F.regexp_extract(sanitize_text(url), _HOST_AND_PATH, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if there is no `://`."""
    return F.regexp_extract(sanitize_text(url), _HOST_AND_PATH, 2)


def evaluate_url_rules(
    url: ColumnOrName, *rule_sets: Sequence[UrlRule], default: str = ALLOW
) -> Column:
    """Return a struct with the matching `rule`, the index of its `rule_set`, and the `verdict`.

    The first rule set with a match takes precedence. Within it, the longest rule name wins, with ties broken by rule
    order. If no rule matches, `rule` and `rule_set` are null and the verdict is `default`. A URL that is null or lacks
    `://` has an empty host and path. URLs are never truncated.

    Host and path are matched as written. Pass `urls.normalize_url(url)` to resolve percent-encoding, `..` and so on.
    """
    ranked_globs = [
        (glob, {"rule": rule.name, "rule_set": set_index, "verdict": rule.verdict})
        for set_index, rules in enumerate(rule_sets)
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
        for glob in rule.globs
    ]
    automaton = GlobAutomaton([glob for glob, _ in ranked_globs])
    outcome_type = pa.struct(
        [("rule", pa.string()), ("rule_set", pa.int32()), ("verdict", pa.string())]
    )
    outcomes = pa.array(
        [{"verdict": default}, *(outcome for _, outcome in ranked_globs)], outcome_type
    )

    def evaluate_batch(canonical_urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.first_matches(canonical_urls.to_pylist()) + 1)

    return map_texts(
        F.concat(url_host(url), url_path(url)),
        lambda: evaluate_batch,
        "rule string, rule_set int, verdict string",
    )

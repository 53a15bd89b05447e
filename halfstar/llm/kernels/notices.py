"""Fuzzy matching of short license notices within a single text."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import regex

# Lowercases ASCII letters and maps non-alphanumeric ASCII characters to spaces.
_CASE_FOLD_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)
).lower()


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license, and the maximum edit distance allowed for a match.

    ``name`` must match exactly, since one edit can turn a short license name into another.
    """

    label: str
    wording: str
    max_edits: int = 0
    name: str = ""


def normalize(text: str) -> str:
    """Return the text's case-folded words, separated and surrounded by single spaces."""
    return b" ".join(
        [b"", *text.encode().translate(_CASE_FOLD_TABLE).split(), b""]
    ).decode()


class NoticeScanner:
    """Finds exact seed matches in one pass, then fuzzy-matches only the windows around them."""

    def __init__(self, notices: Sequence[Notice], names: Mapping[str, str]):
        self._notices = notices
        self._wordings = [normalize(notice.wording) for notice in notices]
        self._verifiers = [
            regex.compile(f"(?b)(?:{regex.escape(wording)}){{e<={notice.max_edits}}}")
            for notice, wording in zip(notices, self._wordings, strict=True)
        ]
        self._names = {normalize(name): label for name, label in names.items()}

        # By the pigeonhole principle, k edits leave at least one of k + 1 seeds unchanged.
        self._seeds = defaultdict(list)
        for notice_id, (notice, wording) in enumerate(
            zip(notices, self._wordings, strict=True)
        ):
            n_seeds = notice.max_edits + 1
            bounds = [len(wording) * i // n_seeds for i in range(n_seeds + 1)]
            for start, end in zip(bounds, bounds[1:], strict=False):
                self._seeds[wording[start:end]].append((notice_id, start))

        self._automaton = ahocorasick.Automaton()
        for phrase in (*self._seeds, *self._names):
            self._automaton.add_word(phrase, phrase)
        self._automaton.make_automaton()

    def scan(self, text: str) -> dict:
        """Return the word count, the word offsets of license names and the spans of notices."""
        normalized = normalize(text)
        mentions, candidates = [], set()
        for last, phrase in (
            self._automaton.iter(normalized) if len(self._automaton) else ()
        ):
            start = last + 1 - len(phrase)
            if phrase in self._names:
                mentions.append((start, self._names[phrase]))
            for notice_id, offset in self._seeds.get(phrase, ()):
                candidates.add((notice_id, start - offset))
        verified = filter(
            None, (self._verify(normalized, *candidate) for candidate in candidates)
        )
        return {
            "n_words": normalized.count(" ") - 1,
            "mentions": list(_to_word_offsets(normalized, sorted(mentions))),
            "notices": _to_original_offsets(text, _resolve_overlaps(set(verified))),
        }

    def _verify(self, normalized: str, notice_id: int, start: int) -> tuple | None:
        notice = self._notices[notice_id]
        length = len(self._wordings[notice_id])
        low = max(start - notice.max_edits, 0)
        high = start + length + notice.max_edits
        match = self._verifiers[notice_id].search(normalized[low:high])
        if match is None or normalize(notice.name) not in normalized[low:high]:
            return None
        matched_text = match.group()
        match_start = low + match.end() - len(matched_text.lstrip(" "))
        match_end = low + match.start() + len(matched_text.rstrip(" "))
        edits = sum(match.fuzzy_counts)
        return match_start, match_end, edits, 1 - edits / length, notice.label


def _to_word_offsets(
    normalized: str, mentions: list[tuple[int, str]]
) -> Iterator[dict]:
    word_offset = char_offset = 0
    for start, label in mentions:
        word_offset += normalized.count(" ", char_offset, start)
        char_offset = start
        yield {"label": label, "word": word_offset}


def _resolve_overlaps(matches: set[tuple]) -> list[tuple]:
    """Keep the longest of any overlapping matches, with a three-character penalty per edit."""
    covered, selected = set(), []
    for match in sorted(matches, key=lambda m: (m[0] - m[1] + 3 * m[2], m)):
        if covered.isdisjoint(span := range(match[0], match[1])):
            covered.update(span)
            selected.append(match)
    return sorted(selected)


def _to_original_offsets(text: str, matches: list[tuple]) -> list[dict]:
    """Map match offsets in the normalized text to code point offsets in the original text."""
    if not matches:
        return []
    offsets = [0]
    for word in regex.finditer(
        "[^ ]+", text.encode().translate(_CASE_FOLD_TABLE).decode()
    ):
        offsets.extend(range(word.start(), word.end() + 1))
    return [
        dict(
            label=label,
            start=offsets[start],
            end=offsets[end - 1] + 1,
            edits=edits,
            score=score,
        )
        for start, end, edits, score, label in matches
    ]

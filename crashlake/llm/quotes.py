"""Separate a message's own text from quoted text at any nesting depth, and hash the passages of both."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Thai, Lao, Burmese, Khmer, kana and Han have no spaces between words, so each character counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"

_QUOTE_MARKERS = re.compile(r"(?:[ \t]*>)+ ?")
_CODE_FENCE = re.compile(r"\s*(```|~~~)")
_SENTENCE_END = re.compile(r"[.!?]\s|[。！？]|\n[ \t\r]*\n")
_WORD = re.compile(rf"[^\W{_UNSPACED_SCRIPT_RANGES}]+|\w")

# Email client attribution lines in English, German, French and Spanish, and the header of an appended message.
_ATTRIBUTION = re.compile(
    r"\b(wrote|writes|said|schrieb\b.{0,100}|a écrit|escribió) ?:\s*$"
)
_ORIGINAL_MESSAGE_HEADER = re.compile(
    r"-{2,} ?Original Message ?-{2,}\s*$", re.IGNORECASE
)


class Line(NamedTuple):
    depth: int
    text: str


class Passage(NamedTuple):
    depth: int
    hash: int
    n_words: int
    whole: int  # hash of the enclosing sentence if this quoted line is a fragment of one; otherwise its own hash


def own_text(text: str) -> str:
    """Strip quoted text, attribution lines and the surrounding blank lines from ``text``.

    Text with no quotes is returned unchanged.
    """
    blocks = list(_group_lines_by_depth(text))
    if all(depth == 0 for depth, _ in blocks):
        return text
    unquoted_blocks = (
        "\n".join(lines).strip("\r\n") for depth, lines in blocks if depth == 0
    )
    return "\n".join(block for block in unquoted_blocks if block.strip())


def extract_passages(text: str) -> list[Passage]:
    """Return the distinct sentences and lines at each quote depth, hashed ignoring case, punctuation and spacing.

    Sentences match quotes that were rewrapped, and lines match quotes with no sentence punctuation.
    Single-word passages are included.
    """
    passages = {}
    for depth, lines in _group_lines_by_depth(text):
        sentences = {
            sentence: _build_passage(depth, sentence)
            for sentence in _SENTENCE_END.split("\n".join(lines))
        }
        fragment_to_sentence = {
            _build_passage(depth, fragment).hash: passage.hash
            for sentence, passage in sentences.items()
            if depth and "\n" in sentence
            for fragment in sentence.split("\n")
        }
        for line in set(lines) - sentences.keys():
            passage = _build_passage(depth, line)
            passages.setdefault(
                (depth, passage.hash),
                passage._replace(
                    whole=fragment_to_sentence.get(passage.hash, passage.hash)
                ),
            )
        passages |= {(depth, passage.hash): passage for passage in sentences.values()}
    return sorted(passage for passage in passages.values() if passage.n_words)


def _build_passage(depth: int, text: str) -> Passage:
    words = _WORD.findall(unicodedata.normalize("NFKC", text).casefold())
    passage_hash = xxh64_intdigest(" ".join(words).encode()) >> 1
    return Passage(depth, passage_hash, len(words), passage_hash)


def _group_lines_by_depth(text: str) -> Iterator[tuple[int, list[str]]]:
    """Group consecutive lines by quote depth, dropping any attribution line that precedes a deeper block."""
    blocks = [
        (depth, [line.text for line in block])
        for depth, block in groupby(_parse_lines(text), lambda line: line.depth)
    ]
    for (depth, lines), (next_depth, _) in zip(blocks, [*blocks[1:], (0, [])]):
        if next_depth > depth:
            while lines and not lines[-1].strip():
                lines.pop()
            if lines and _ATTRIBUTION.search(lines[-1]):
                lines.pop()
        yield depth, lines


def _parse_lines(text: str) -> Iterator[Line]:
    """Yield each line with quote markers stripped. Inside a code fence, ``>`` is a prompt, not a quote marker."""
    base_depth, in_code_fence = 0, False
    for line in text.split("\n"):
        in_code_fence ^= bool(_CODE_FENCE.match(line))
        if not in_code_fence and (markers := _QUOTE_MARKERS.match(line)):
            yield Line(base_depth + markers[0].count(">"), line[markers.end() :])
        elif not in_code_fence and _ORIGINAL_MESSAGE_HEADER.match(line):
            base_depth += 1
            yield Line(base_depth, "")
        else:
            yield Line(base_depth, line)

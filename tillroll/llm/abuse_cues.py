"""Detect abusive terms, including obfuscated spellings, and weight them by context."""

import re
from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import Lists
from tillroll.llm.levenshtein import LexiconAutomaton
from tillroll.llm.words import Words, build_alphabet_table, normalize_texts

# Common English insults. Insults in other languages are learned from labels.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot imbecile jerk loser "
    "moron pathetic scum scumbag stupid trash worthless"
).split()

# Context words that indicate how a term is used, and the corresponding weight multipliers.
_REPORTING_WORDS = set(
    b"called calling calls insult phrase quote quoted said says slur term word".split()
)
_NEGATION_WORDS = set(b"aren isn never not wasn weren".split())
_SECOND_PERSON_WORDS = set(b"u ur you your youre yourself".split())
_QUOTED = 0.05
_REPORTED = 0.1
_NEGATED = 0.1
_ADDRESSED = 1.5
_WINDOW_WORDS, _QUOTE_WINDOW_WORDS = 4, 16

_TOKEN_ALPHABET = build_alphabet_table(
    lambda character: character.isalnum() or character in "$*@"
)
# Map digits and symbols to the letters they replace in leetspeak.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457$@", b"oieastsa")
_REPEATED_LETTERS = re.compile(rb"([a-z])\1\1+")
_OPEN_QUOTE = re.compile(
    rb"""(?<![\w\x80-\xff.,!?])["'](?!\s)(?:[^"']|(?<=\w)'(?=\w))*\Z"""
)
_CLOSING_QUOTE = re.compile(rb"""(?:[^"']|'(?=\w))*(?<!\s)["']""")
_SENTENCE_END = re.compile(rb'[.!?;"\n]')
_PLAIN_WORD = re.compile(rb"[a-z\x80-\xff]+")


class Cue(NamedTuple):
    """A lexicon match in a text, with its context weight."""

    text: int
    word: int
    term: int
    edits: int
    context: float


def tokenize_and_normalize(texts: pa.Array) -> tuple[Words, Lists, list[str]]:
    """Return the tokenized words, their vocabulary ids, and the deobfuscated vocabulary."""
    cleaned = pc.replace_substring_regex(texts, "[“”„«»]", '"')
    words = Words(
        normalize_texts(pc.replace_substring_regex(cleaned, "[‘’]", "'")),
        _TOKEN_ALPHABET,
    )
    word_ids, vocabulary = words.numbered()
    trimmed = pc.ascii_rtrim(pc.ascii_ltrim(vocabulary, "*@"), "$*@")
    non_numeric = pc.if_else(pc.utf8_is_digit(trimmed), "", trimmed)
    lines = Lists.of_bytes(
        pc.binary_join_element_wise(non_numeric, "", "\n")
    ).values.tobytes()
    spellings = _REPEATED_LETTERS.sub(rb"\1\1", lines.translate(_LEETSPEAK_TABLE))
    return words, word_ids, spellings.decode().split("\n")[:-1]


def find_cues(
    texts: pa.Array, automaton: LexiconAutomaton, allowlist: Collection[str]
) -> tuple[list[Cue], np.ndarray]:
    """Return the cues in order of occurrence, and the word count of each text.

    Words in ``allowlist`` are excluded from fuzzy matching but can still match exactly.
    """
    words, word_ids, spellings = tokenize_and_normalize(texts)
    matches = {
        word_id: match
        for word_id, match in enumerate(map(automaton.match, spellings))
        if match and not (match.edits and spellings[word_id] in allowlist)
    }
    positions = np.flatnonzero(np.isin(word_ids.values, list(matches)))
    rows = np.searchsorted(word_ids.offsets, positions, "right") - 1
    cues = []
    for pos, row, word_id in zip(
        positions.tolist(), rows.tolist(), word_ids.values[positions].tolist()
    ):
        text_start, text_end = word_ids.offsets[row : row + 2].tolist()
        weight = context_score(*_get_context_window(words, pos, text_start, text_end))
        cues.append(Cue(row, pos - text_start, *matches[word_id], weight))
    return cues, word_ids.sizes


def _get_context_window(
    words: Words, pos: int, text_start: int, text_end: int
) -> tuple[bytes, bytes]:
    """Return a word's left and right context within its text, including adjacent punctuation."""
    start = words.starts[max(pos - _QUOTE_WINDOW_WORDS, text_start)] - 1
    stop = words.ends[min(pos + _QUOTE_WINDOW_WORDS, text_end - 1)] + 2
    return words.source[start : words.starts[pos]], words.source[words.ends[pos] : stop]


def context_score(before: bytes, after: bytes) -> float:
    """Return a term's weight multiplier given its lowercase context, or 1 if that is neutral."""
    if (b'"' in before or b"'" in before) and _OPEN_QUOTE.search(before):
        if _CLOSING_QUOTE.match(after):
            return _QUOTED
    leading = _PLAIN_WORD.findall(_SENTENCE_END.split(before)[-1])[-_WINDOW_WORDS:]
    trailing = _PLAIN_WORD.findall(_SENTENCE_END.split(after, 1)[0])[:_WINDOW_WORDS]
    if _NEGATION_WORDS.intersection(leading[-3:]):
        return _NEGATED
    if _SECOND_PERSON_WORDS.intersection(leading + trailing):
        return _ADDRESSED
    return _REPORTED if _REPORTING_WORDS.intersection(leading) else 1.0

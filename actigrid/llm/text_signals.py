"""Count-based quality signals that measure how closely a text resembles prose."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from actigrid.llm import batches

SIGNALS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that the text has twice or more",
    "n_distinct_words": "different words",
    "n_letterless_words": "words without a letter",
    "n_capital_words": "words of two or more characters, all in capitals",
    "n_digits": "ASCII digits",
    "n_punctuation": "ASCII punctuation marks",
    "n_lines": "lines with a word",
    "n_open_lines": "lines with a word that do not end like a sentence",
}

_SYMBOLS = "#*$%&|<>"
_SENTENCE_ENDS = ".!?\"')…”’»。！？"
_REPEAT_WINDOW = 3


def text_signals(text: Column | str) -> Column:
    """Return a struct of all ``SIGNALS`` computed over the full text. Null is treated as empty."""

    @arrow_udf(", ".join(f"{name} long" for name in SIGNALS))
    def signals_udf(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches.iter_with_memory_release(text_batches):
            yield pa.concat_arrays(
                [_measure(texts[chunk]) for chunk in batches.iter_chunk_slices(texts)]
            )

    return signals_udf(batches.sanitize_text(text))


def _measure(texts: pa.Array) -> pa.StructArray:
    signals = _word_signals(texts) | _character_signals(texts) | _line_signals(texts)
    columns = [signals[name].astype(np.int64) for name in SIGNALS]
    return pa.StructArray.from_arrays(columns, list(SIGNALS))


def _word_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = batches.split_words(texts)
    vocab = words.vocabulary
    lengths = pc.utf8_length(words.vocabulary)
    is_all_caps = pc.and_(pc.utf8_is_upper(vocab), pc.greater(lengths, 1))
    return {
        "n_words": words.counts,
        "word_chars": words.total(lengths),
        "n_repeat_words": _count_repeated_words(words),
        "n_distinct_words": _count_distinct_per_text(
            words.owners, words.codes, len(texts)
        ),
        "n_letterless_words": words.total(
            pc.invert(pc.match_substring_regex(vocab, r"\pL"))
        ),
        "n_capital_words": words.total(is_all_caps),
    }


def _count_repeated_words(words: batches.TokenizedTexts) -> np.ndarray:
    starts = batches.window_starts(words, _REPEAT_WINDOW)
    columns = [
        words.owners[starts],
        *(words.codes[starts + i] for i in range(_REPEAT_WINDOW)),
    ]
    ngram_codes = batches.dense_codes(batches.tuple_codes(columns))
    repeat_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    is_repeated = np.zeros(len(words.codes), bool)
    for i in range(_REPEAT_WINDOW):
        is_repeated[repeat_starts + i] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.counts))


def _character_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = batches.raw_bytes(texts)

    def count_chars(characters: str) -> np.ndarray:
        byte_mask = np.isin(np.arange(256), list(characters.encode()))
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask.take(data)), offsets))

    return {
        "n_symbols": count_chars(_SYMBOLS),
        "n_digits": count_chars(string.digits),
        "n_punctuation": count_chars(string.punctuation),
    }


def _line_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_ids = pc.list_parent_indices(lines_by_text).to_numpy()
    last_chars = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines), -1)
    non_blank = np.asarray(pc.binary_length(last_chars)) > 0
    ends_sentence = np.asarray(
        pc.is_in(last_chars, pa.array(list(_SENTENCE_ENDS), texts.type))
    )
    codes = lines.dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(text_ids[non_blank], minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - _count_distinct_per_text(text_ids[non_blank], codes[non_blank], len(texts)),
        "n_open_lines": np.bincount(
            text_ids[non_blank & ~ends_sentence], minlength=len(texts)
        ),
    }


def _count_distinct_per_text(
    text_ids: np.ndarray, codes: np.ndarray, n_texts: int
) -> np.ndarray:
    pairs = np.sort(text_ids << 32 | codes)
    return np.bincount(pairs[np.diff(pairs, prepend=-1) != 0] >> 32, minlength=n_texts)

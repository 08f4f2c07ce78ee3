"""Language identification by cross parsing (Ziv and Merhav, 1993).

Each language has a suffix automaton built from labelled reference text. A document is split into
the longest phrases that occur in the reference. Its cross entropy is estimated as the number of
phrases times the bits needed to encode a reference offset, and the language with the lowest cross
entropy is predicted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobmart.llm.batches import (
    Columns,
    sizes_to_offsets,
    select_id_and_text,
    map_batches,
    concat_ranges,
    segment_sums,
)
from jobmart.llm.sampling import sample_by_label, texts_by_label
from jobmart.llm.words import text_bytes

UNDETERMINED = "und"
# Parsing is vectorised across blocks of text. Each block starts a new phrase in every language.
_BLOCK_SYMBOLS = 256
_PADDING, _UNKNOWN = 0, 1


class LanguageModel:
    """Per-language parsing tables over a shared alphabet of all bytes in the reference texts."""

    def __init__(self, references: Mapping[str, bytes]):
        self.languages = sorted(
            language for language, text in references.items() if text
        )
        texts = [
            np.frombuffer(references[language], np.uint8) for language in self.languages
        ]
        alphabet = np.unique(np.frombuffer(b"".join(references.values()), np.uint8))
        self._symbols = np.full(256, _UNKNOWN, np.uint8)
        self._symbols[alphabet] = np.arange(len(alphabet)) + 2
        num_symbols = len(alphabet) + 2
        self._tables = [
            _build_parsing_table(self._symbols[text].tolist(), num_symbols)
            for text in texts
        ]
        self._phrase_bits = np.log2([len(text) + 1 for text in texts])

    def phrases(self, letters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count phrases per language (row) and text (column), with texts delimited by `offsets`."""
        lengths = np.diff(offsets)
        block_offsets = sizes_to_offsets(-(-lengths // _BLOCK_SYMBOLS))
        padded = np.full(block_offsets[-1] * _BLOCK_SYMBOLS, _PADDING, np.uint8)
        padded[concat_ranges(block_offsets[:-1] * _BLOCK_SYMBOLS, lengths)] = (
            self._symbols[letters]
        )
        symbols_by_position = np.ascontiguousarray(padded.reshape(-1, _BLOCK_SYMBOLS).T)

        counts = np.ones((len(self._tables), block_offsets[-1]), np.int32)
        for table, phrase_counts in zip(self._tables, counts):
            entries = np.zeros(block_offsets[-1], np.int32)
            for symbols in symbols_by_position:
                entries = table.take((entries >> 1) + symbols)
                phrase_counts += entries & 1
        return np.array(
            [segment_sums(phrase_counts, block_offsets) for phrase_counts in counts]
        )

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return the encoding cost in bits of each text (column) in each language (row)."""
        return self.phrases(*normalise_letters(texts)) * self._phrase_bits[:, None]


def fit_language_model(
    labelled: DataFrame, sample_rows: int = 400, reference_bytes: int = 1 << 15
) -> LanguageModel:
    """Fit a model on `doc_id`, `text` and `lang`, ignoring rows with a null in any of them.

    Each language is represented by `reference_bytes` of lines from at most `sample_rows` documents.
    Lines repeated in the sample are used last, as they are boilerplate, often in another language.
    """
    labels = labelled.select("doc_id", col("lang").cast("string").alias("label"))
    sample = sample_by_label(
        labelled, labels, sample_rows, 32 * reference_bytes
    ).toArrow()
    lines_by_lang = {
        lang: b"\n".join(texts).splitlines()
        for lang, texts in texts_by_label(sample).items()
    }
    line_counts = Counter(line for lines in lines_by_lang.values() for line in lines)
    references = {}
    for language, lines in lines_by_lang.items():
        ranked_lines = sorted(
            set(lines),
            key=lambda line: (line_counts[line], xxhash.xxh3_64_intdigest(line)),
        )
        text = b" ".join(ranked_lines)[: 2 * reference_bytes].decode(errors="ignore")
        references[language] = normalise_letters(pa.array([text]))[0][
            :reference_bytes
        ].tobytes()
    return LanguageModel(references)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a `score` from 0 to 1 for each row, without a shuffle.

    The score is 1 minus the ratio of the lowest cost to the second lowest, or 1 for a
    single-language model. Ties are broken alphabetically. The result is "und" with score 0 if the
    text is null or has no letters, or if the model has no languages. Duplicate rows and rows with
    a null id are scored normally.
    """
    schema = "doc_id long, lang_pred string, score double"
    return map_batches(
        select_id_and_text(docs), partial(_identify_batch, model), schema
    )


def normalise_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, collapse runs of non-letter ASCII to a space, and return bytes and offsets."""
    data, offsets = text_bytes(pc.ascii_lower(texts))
    is_letter = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    follows_letter = np.append(False, is_letter)
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return (
        np.where(is_letter, data, np.uint8(ord(" ")))[keep_mask],
        offsets - dropped_before,
    )


def build_suffix_automaton(symbols: Sequence[int]) -> list[dict[int, int]]:
    """Return the transitions of the minimal suffix automaton of `symbols` (Blumer et al.)."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


def _build_parsing_table(symbols: Sequence[int], num_symbols: int) -> np.ndarray:
    """Build a flat transition table indexed by state and symbol.

    Each entry is twice the next state's offset, plus 1 if a new phrase starts. A symbol missing
    from the reference text is its own phrase and leads to an extra state with no transitions.
    """
    transitions = build_suffix_automaton(symbols)
    targets = np.full((len(transitions) + 1, num_symbols), -1, np.int32)
    targets[0] = len(transitions)
    for state, outgoing in enumerate(transitions):
        for symbol, target in outgoing.items():
            targets[state, symbol] = target
    targets[:, _PADDING] = np.arange(len(targets))
    return np.where(
        targets >= 0, 2 * num_symbols * targets, 2 * num_symbols * targets[0] + 1
    ).ravel()


def _identify_batch(model: LanguageModel, batch: pa.RecordBatch) -> Columns:
    predictions = np.full(batch.num_rows, UNDETERMINED, object)
    scores = np.zeros(batch.num_rows)
    has_letters = pc.match_substring_regex(batch["text"], r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    if model.languages and has_letters.any():
        costs = model.bits(batch["text"].filter(has_letters))
        sorted_costs = np.sort(costs, axis=0)
        predictions[has_letters] = np.array(model.languages, object)[
            costs.argmin(axis=0)
        ]
        scores[has_letters] = (
            1 - sorted_costs[0] / sorted_costs[1] if len(sorted_costs) > 1 else 1
        )
    return {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}

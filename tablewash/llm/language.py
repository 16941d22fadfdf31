"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a sample of labelled text and a suffix automaton that accepts its substrings. A
text is parsed greedily, left to right, into the longest phrases the automaton accepts. Each phrase
costs the bits needed to encode an offset into the sample, so the phrase count estimates the cross
entropy. The language with the lowest normalized phrase count is predicted.

Prediction is a single pass with no shuffle. Texts are split into fixed-length lanes that run through
an automaton as one vectorized batch. Each lane's parse is then continued into the next lane until
the two parses converge, so the result matches a sequential parse of the whole text.
"""

from itertools import count, groupby
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    length,
    lit,
    map_from_arrays,
    sequence,
    struct,
    substring,
    when,
)

from tablewash.errors import TablewashError
from tablewash.llm.documents import document_key, lot, sanitize_text, expand_struct
from tablewash.llm.pieces import to_utf8_bytes, map_texts
from tablewash.operators.dedup import top_per_group

UNDETERMINED_LANGUAGE = "und"
SAMPLE_BYTES = 2**16
PASSAGE_CHARS = 256
LANE_BYTES = 512
# An automaton has under three edges per sample byte, so this caps the model size sent to tasks.
TOTAL_SAMPLE_BYTES = 2**23

_RESULT_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, mean_match double"
)
_LETTER_PATTERN = r"\p{L}"
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_UNSEEN, _PADDING = 0, 1
_LANE_BATCH_SIZE = 8192


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as an edge list. State 0 is the start state."""

    sample_bytes: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray


def build_automaton(sample: bytes) -> SuffixAutomaton:
    """Build the minimal suffix automaton of a sample in linear time (Blumer et al., 1985)."""
    edges = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0

    def add_state(transitions: dict[int, int], suffix_link: int, depth: int) -> int:
        edges.append(transitions)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(edges) - 1

    for symbol in sample:
        state, last = last, add_state({}, 0, depths[last] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][symbol]
        if depths[target] > depths[state] + 1:
            clone = add_state(
                dict(edges[target]), suffix_links[target], depths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_links[state]

    edge_rows = (
        (state, *edge)
        for state, transitions in enumerate(edges)
        for edge in transitions.items()
    )
    sources, symbols, targets = np.fromiter(edge_rows, (np.int32, 3)).T
    return SuffixAutomaton(len(sample), sources, symbols.astype(np.uint8), targets)


def _build_transition_table(
    automaton: SuffixAutomaton,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte-to-column mapping and a flattened transition table.

    Each entry is twice the offset of the next state's row, plus 1 if a new phrase starts.
    """
    alphabet = np.unique(automaton.symbols)
    byte_to_column = np.full(256, _UNSEEN, np.uint8)
    width = len(alphabet) + 2
    byte_to_column[0], byte_to_column[alphabet] = _PADDING, np.arange(2, width)
    encoded_targets = 2 * width * automaton.targets
    edge_columns = byte_to_column[automaton.symbols]

    is_start_edge = automaton.sources == 0
    restart_row = np.ones(width, np.int32)
    restart_row[_PADDING] = 0
    restart_row[edge_columns[is_start_edge]] += encoded_targets[is_start_edge]
    table = np.tile(restart_row, (automaton.targets.max() + 1, 1))
    table[automaton.sources, edge_columns] = encoded_targets + is_start_edge
    return byte_to_column, table.ravel()


def _fix_lane_boundaries(
    states: np.ndarray, symbols: np.ndarray, table: np.ndarray
) -> None:
    """Correct, in place, the states of lanes that were each parsed from the start state.

    Two parses of a text almost always converge within a few phrases, so all boundaries are fixed in
    a vectorized loop. Periodic text may never converge, so the rest is fixed in one sequential pass.
    """
    pending = np.arange(LANE_BYTES, len(states), LANE_BYTES)
    for _ in range(LANE_BYTES):
        new_states = table[(states[pending - 1] >> 1) + symbols[pending]]
        changed = new_states >> 1 != states[pending] >> 1
        states[pending] = new_states
        if not len(pending := pending[changed] + 1):
            return

    states, symbols, table = map(memoryview, (states, symbols, table))
    for start in pending.tolist():
        for pos in count(start):
            old_state, states[pos] = (
                states[pos],
                table[(states[pos - 1] >> 1) + symbols[pos]],
            )
            if old_state >> 1 == states[pos] >> 1:
                break


def count_phrases(texts: list[bytes], automata: list[SuffixAutomaton]) -> np.ndarray:
    """Count the longest-match phrases in each text (row) under each automaton (column)."""
    # Every text ends in padding, which resets the automaton to its start state.
    lane_counts = [len(text) // LANE_BYTES + 1 for text in texts]
    padded = b"".join(
        text.ljust(n * LANE_BYTES, b"\0") for text, n in zip(texts, lane_counts)
    )
    bytes_by_step = np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T.copy()
    lane_to_text = np.repeat(np.arange(len(texts)), lane_counts)

    phrase_counts = np.empty((len(texts), len(automata)))
    states_by_step = np.empty(bytes_by_step.shape, np.int32)
    states_by_lane = np.empty(bytes_by_step.T.shape, np.int32)
    for i, automaton in enumerate(automata):
        (byte_to_column, table), states = _build_transition_table(automaton), np.zeros(
            len(lane_to_text), np.int32
        )
        for step, symbols in enumerate(bytes_by_step):
            states = states_by_step[step] = table.take(
                (states >> 1) + byte_to_column.take(symbols)
            )
        states_by_lane[:] = states_by_step.T
        _fix_lane_boundaries(
            states_by_lane.ravel(),
            np.frombuffer(padded.translate(byte_to_column), np.uint8),
            table,
        )
        states_by_lane &= 1
        phrase_counts[:, i] = np.bincount(
            lane_to_text, states_by_lane.sum(axis=1), len(texts)
        )
    return phrase_counts


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Return lowercase, space-delimited words. Consecutive repeats add no signal and are dropped."""
    tokenized = (
        text.translate(_LETTERS_ONLY_TABLE).split()
        for text in to_utf8_bytes(pc.utf8_lower(texts))
    )
    return [
        b" %b " % b" ".join([word for word, _ in groupby(words)]) for words in tokenized
    ]


def fit_languages(
    labelled_df: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    total_bytes: int = TOTAL_SAMPLE_BYTES,
) -> dict[str, SuffixAutomaton]:
    """Build one automaton per `lang`, ordered by descending amount of text.

    Each uses at most `sample_bytes` of passages sampled from across the language's texts, and the
    combined samples are capped at `total_bytes`. Rows with a null language or no letters are
    ignored.
    """
    texts_df = labelled_df.select(document_key(), "lang", sanitize_text().alias("text"))
    texts_df = texts_df.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    texts_df = texts_df.withColumn("passages", F.ceil(length("text") / PASSAGE_CHARS))
    max_languages = total_bytes // PASSAGE_CHARS
    totals_df = texts_df.groupBy("lang").agg(F.sum("passages").alias("passages"))
    passage_counts = dict(
        totals_df.orderBy(desc("passages"), "lang").take(max_languages + 1)
    )
    if len(passage_counts) > max_languages:
        raise TablewashError(
            f"Over {max_languages} languages cannot share {total_bytes} bytes of samples."
        )
    if not passage_counts:
        return {}

    sample_bytes = min(sample_bytes, total_bytes // len(passage_counts))
    # Oversample, because some passages are short or duplicated.
    max_passages = 2 * ceil(sample_bytes / PASSAGE_CHARS)
    sample_rates = map_from_arrays(
        lit(list(passage_counts)),
        lit([2 * max_passages / n for n in passage_counts.values()]),
    )
    passage = substring("text", col("no") * PASSAGE_CHARS + 1, PASSAGE_CHARS)
    sampled_df = (
        texts_df.withColumn("no", explode(sequence(lit(0), col("passages") - 1)))
        .withColumn("lot", lot("key", "no"))
        .filter(col("lot") < sample_rates[col("lang")])
        .select("lang", "lot", passage.alias("text"))
    )
    passages_by_lang = {lang: {} for lang in passage_counts}
    rows = top_per_group(sampled_df, ["lang"], ["lot", "text"], max_passages).collect()
    for row in sorted(rows, key=lambda row: row.place):
        passages_by_lang[row.lang][row.text] = None
    samples = _normalize_texts(
        pa.array([" ".join(passages) for passages in passages_by_lang.values()])
    )
    return {
        lang: build_automaton(sample[:sample_bytes])
        for lang, sample in zip(passage_counts, samples)
    }


def _identify_batch(
    texts: pa.Array, automata: dict[str, SuffixAutomaton]
) -> pa.StructArray:
    normalized = _normalize_texts(texts)
    lengths = np.array([len(text) for text in normalized])
    phrase_counts = count_phrases(normalized, list(automata.values()))
    pointer_bits = np.array(
        [log2(automaton.sample_bytes) for automaton in automata.values()]
    )
    bits = phrase_counts * pointer_bits
    best_indices = bits.argmin(axis=1)
    min_bits = bits.min(axis=1)
    # Softmax: each extra normalized phrase makes a language e times less likely than the best one.
    scores = 1 / np.exp((min_bits[:, None] - bits) / pointer_bits.max()).sum(axis=1)

    is_blank = pc.binary_length(texts).to_numpy() == 0
    result = {
        "lang_pred": np.where(
            is_blank, UNDETERMINED_LANGUAGE, np.array(list(automata))[best_indices]
        ),
        "score": np.where(is_blank, 0.0, scores),
        "cross_entropy": pa.array(min_bits / lengths, mask=is_blank),
        "mean_match": pa.array(
            lengths / phrase_counts[np.arange(len(best_indices)), best_indices],
            mask=is_blank,
        ),
    }
    return pa.record_batch(result).to_struct_array()


def identify_languages(
    docs: DataFrame, automata: dict[str, SuffixAutomaton]
) -> DataFrame:
    """Add `lang_pred` and its confidence `score` from 0 to 1, based only on the full `text`.

    Also adds the predicted language's `cross_entropy` in bits per byte and `mean_match` length in
    bytes. Existing columns with these names are overwritten. Ties go to the language listed first.
    Texts that are null or have no letters get `und` with score 0, as do all texts if `automata` is
    empty. Rows are never dropped or merged, and an empty input returns an empty result.
    """
    if not automata:
        undetermined = struct(*map(lit, (UNDETERMINED_LANGUAGE, 0.0, None, None))).cast(
            f"struct<{_RESULT_SCHEMA}>"
        )
        return expand_struct(docs, undetermined, _RESULT_SCHEMA)
    text = when(col("text").rlike(_LETTER_PATTERN), sanitize_text()).otherwise("")
    chunk_bytes = _LANE_BATCH_SIZE * LANE_BYTES
    result = map_texts(
        text,
        lambda texts: _identify_batch(texts, automata),
        _RESULT_SCHEMA,
        chunk_bytes,
    )
    return expand_struct(docs, result, _RESULT_SCHEMA)

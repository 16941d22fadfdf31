"""Passage-level deduplication by hashing sliding windows ("runs") of consecutive sentences.

A run qualifies if it meets both a sentence and a word threshold; the word threshold prevents short
text like "Yes. No. Maybe." from being treated as a duplicate. A long passage also qualifies when it
lacks the punctuation to form several sentences. Every qualifying run is covered by the shortest
runs that start or end at one of its sentences, so only those are hashed. The hashes are joined
across the corpus, and a sentence is removed if any run containing it occurred earlier, either in a
document with a smaller ID or in the same document.

This step shuffles only hashes and run indices, and finds the first occurrence with an aggregation,
so a passage shared by most documents does not skew a single task. Hashes are 64-bit: among n
distinct runs, the probability that a given run collides with an earlier one is below n / 2**64.
"""

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    posexplode,
    when,
)

from tablewash.llm.documents import (
    join_on_document_key,
    select_keyed_texts,
    document_sort_key,
    sanitize_text,
)
from tablewash.llm.pieces import map_texts
from tablewash.operators.joins import join_balanced
from tablewash.storage import materialize

# A sentence ends at a newline, a CJK terminator, or terminal punctuation followed by whitespace.
_SENTENCE_END_PATTERN = re.compile(
    r"""[.!?…。！？\n](?:(?<=[。！？\n])\s*|["'”’»)\]]*+\s+)"""
)
_RESULT_SCHEMA = "text string, removed_spans array<struct<start: int, end: int>>"


class RunThresholds(NamedTuple):
    """Minimum size of a duplicate run: both `sentences` and `words`, or `passage_words` alone."""

    sentences: int = 2
    words: int = 25
    passage_words: int = 50


def find_sentence_boundaries(text: str) -> list[int]:
    """Return sentence start offsets and the final end offset.

    Each sentence includes its trailing whitespace.
    """
    start = len(text) - len(text.lstrip())
    bounds = [
        start,
        *(match.end() for match in _SENTENCE_END_PATTERN.finditer(text, start)),
    ]
    return bounds if bounds[-1] == len(text) else [*bounds, len(text)]


def _split_sentences(text: str, bounds: list[int]) -> list[list[str]]:
    return [text[start:end].split() for start, end in pairwise(bounds)]


def _find_shortest_runs(
    sentences: list[list[str]], thresholds: RunThresholds
) -> list[tuple[int, int]]:
    """Return the sorted (start, stop) of the shortest runs starting or ending at each sentence."""
    word_offsets = [0, *accumulate(map(len, sentences))]
    runs = set()
    for i, offset in enumerate(word_offsets):
        stop = max(
            bisect_left(word_offsets, offset + thresholds.words),
            i + thresholds.sentences,
        )
        start = min(
            bisect_right(word_offsets, offset - thresholds.words) - 1,
            i - thresholds.sentences,
        )
        runs.add(
            (i, min(stop, bisect_left(word_offsets, offset + thresholds.passage_words)))
        )
        runs.add(
            (
                max(
                    start,
                    bisect_right(word_offsets, offset - thresholds.passage_words) - 1,
                ),
                i,
            )
        )
    return sorted(run for run in runs if run[0] >= 0 and run[1] <= len(sentences))


def _hash_runs(text: str, thresholds: RunThresholds) -> np.ndarray:
    sentences = _split_sentences(text, find_sentence_boundaries(text))
    normalized = [" ".join(words) for words in sentences]
    runs = (
        " ".join(normalized[start:stop])
        for start, stop in _find_shortest_runs(sentences, thresholds)
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, runs), np.uint64).view(np.int64)


def _remove_runs(text: str, run_indices: list[int], thresholds: RunThresholds) -> dict:
    bounds, spans = find_sentence_boundaries(text), []
    runs = _find_shortest_runs(_split_sentences(text, bounds), thresholds)
    for run_start, run_stop in (runs[i] for i in sorted(run_indices)):
        if spans and bounds[run_start] <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], bounds[run_stop])
        else:
            spans.append((bounds[run_start], bounds[run_stop]))
    gaps = pairwise([(0, 0), *spans, (len(text), None)])
    cleaned_text = "".join(text[start:end] for (_, start), (end, _) in gaps)
    return {"text": cleaned_text, "removed_spans": spans}


def _find_duplicate_runs(docs: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Return (key, run_no) for each run that duplicates an earlier one."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        hashes = [_hash_runs(text, thresholds) for text in texts.to_pylist()]
        return pa.array(hashes, pa.list_(pa.int64()))

    hashes = map_texts(col("text"), hash_batch, "array<bigint>").alias("hashes")
    hashed_docs = materialize(select_keyed_texts(docs).select("key", hashes))
    runs = hashed_docs.select("key", posexplode("hashes").alias("run_no", "hash"))
    duplicate_hashes = runs.groupBy("hash").count().filter(col("count") > 1)
    occurrences = materialize(
        join_balanced(runs, duplicate_hashes, ["hash"], "left_semi")
    )
    first_occurrences = occurrences.groupBy("hash").agg(
        F.min(document_sort_key("run_no")).alias("first")
    )
    return join_balanced(occurrences, first_occurrences, ["hash"]).filter(
        document_sort_key("run_no") > col("first")
    )


def remove_repeated_spans(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Remove duplicate passages from `text` and record them in `removed_spans`.

    Spans are code point offsets into the original text. Runs are compared after normalizing
    whitespace. All rows and their other columns are preserved, even if no text remains; an existing
    `removed_spans` column is overwritten. Null and empty texts are unchanged, and long texts are
    not truncated. Rows with a null ID sort last. Different texts that share an ID are ordered
    arbitrarily but deterministically, and rows with the same ID and text get the same result.
    """

    @arrow_udf(_RESULT_SCHEMA)
    def remove_runs_udf(texts: pa.Array, run_lists: pa.Array) -> pa.Array:
        rows = ((text.as_py(), runs.as_py()) for text, runs in zip(texts, run_lists))
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        result_type = pa.struct([("text", texts.type), ("removed_spans", spans_type)])
        return pa.array(
            [
                _remove_runs(text, runs, thresholds) if runs else None
                for text, runs in rows
            ],
            result_type,
        )

    # `removed_spans` temporarily holds the run indices until the actual spans overwrite it.
    duplicate_runs = _find_duplicate_runs(docs, thresholds)
    run_indices = col("removed_spans")
    runs_to_remove = duplicate_runs.groupBy("key").agg(
        collect_set("run_no").alias("removed_spans")
    )
    cleaned = remove_runs_udf(
        when(run_indices.isNotNull(), sanitize_text()), run_indices
    )
    return join_on_document_key(docs, materialize(runs_to_remove)).withColumns(
        {
            "text": coalesce(cleaned["text"], "text"),
            "removed_spans": coalesce(cleaned["removed_spans"], array()),
        }
    )

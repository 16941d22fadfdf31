"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document. Each task indexes its texts in segments of bounded size, so
even the most frequent term has a short posting list. Each segment is stored as one row:

    documents   the key and word count of each text, in position order
    postings    a compressed Arrow table of every term and its delta-encoded positions

Neither building nor searching shuffles the index. Instead, the phrases are sent to the segments in
blocks of bounded size. There, the posting lists of a phrase's terms are shifted by their offsets in
the phrase and intersected, from the rarest term to the most frequent.
"""

import re
from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    inline,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    translate,
    xxhash64,
)

from tablewash.llm.documents import select_keyed_texts
from tablewash.llm.pieces import (
    to_utf8_bytes,
    concat_ranges,
    chunk_by_size,
    chunk_texts,
)
from tablewash.storage import materialize

# A word is a run of digits, letters a to z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEGMENT_BYTES = 4 * 2**20
# Approximate size of the phrases sent to the tasks at once. Larger inputs take multiple passes.
BLOCK_BYTES = 32 * 2**20
# Number of candidate matches that a task evaluates at a time.
CANDIDATE_BATCH_SIZE = 2**18

_CASE_FOLD_TABLE = bytes(
    byte if re.match(WORD_PATTERN, chr(byte)) else 32
    for byte in bytes(range(256)).lower()
)
# Each posting is packed into one integer: term_id * _STRIDE + position.
_STRIDE = 2**32


def words(text: Column) -> Column:
    """Tokenize a text into index terms, lowercasing only the letters A to Z."""
    return regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(WORD_PATTERN), 0
    )


def _build_segment(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build the index row for one segment."""
    normalized = (
        text.translate(_CASE_FOLD_TABLE).strip() or None
        for text in to_utf8_bytes(docs["text"])
    )
    tokens = pc.ascii_split_whitespace(pa.array(normalized, pa.string()))
    doc_lengths = tokens.value_lengths().fill_null(0).cast(pa.int64())
    documents = pa.StructArray.from_arrays(
        [docs["key"], doc_lengths], ["key", "n_words"]
    )

    encoded_terms = tokens.flatten().dictionary_encode()
    term_ids = encoded_terms.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids * _STRIDE + np.arange(len(term_ids))).astype(np.int32)
    offsets = np.append(0, np.cumsum(np.bincount(term_ids)))
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    posting_lists = pa.table(
        {
            "term": encoded_terms.dictionary,
            "gaps": pa.ListArray.from_arrays(offsets, gaps),
        }
    )

    stream = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(stream, posting_lists.schema, options=options) as writer:
        writer.write(posting_lists)
    document_list = pa.ListArray.from_arrays([0, len(docs)], documents)
    return pa.record_batch(
        {"documents": document_list, "postings": [stream.getvalue().to_pybytes()]}
    )


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build an index of every word in every text. Persist the result before searching it.

    A text is never split across segments. Null and empty texts are recorded with zero words.
    Segments are independent, so an index of new texts can be appended to an existing one.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _build_segment(batch[chunk])
                for chunk in chunk_texts(batch["text"], segment_bytes)
            )

    texts_df = select_keyed_texts(docs)
    key_type = dict(texts_df.dtypes)["key"]
    schema = (
        f"documents array<struct<key: {key_type}, n_words: bigint>>, postings binary"
    )
    return texts_df.mapInArrow(build_segments, schema)


def get_indexed_documents(index_df: DataFrame) -> DataFrame:
    """Return (key, n_words) for every indexed row."""
    return index_df.select(inline("documents"))


class _Postings:
    """The posting lists of one segment, decoded into a single sorted array."""

    def __init__(self, posting_lists: pa.Table):
        self.counts = (
            pc.list_value_length(posting_lists["gaps"]).to_numpy().astype(np.int64)
        )
        self.heads = np.cumsum(self.counts) - self.counts
        prefix_sums = np.cumsum(
            np.append(0, pc.list_flatten(posting_lists["gaps"]).to_numpy())
        )
        base_offsets = np.arange(len(posting_lists)) * _STRIDE - prefix_sums[self.heads]
        self.entries = prefix_sums[1:] + np.repeat(base_offsets, self.counts)
        self._fenced = np.concatenate(
            [[-_STRIDE], self.entries, [len(posting_lists) * _STRIDE]]
        )

    def following(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a large sentinel."""
        next_entries = self._fenced[
            np.searchsorted(self.entries, term_ids * _STRIDE + positions) + 1
        ]
        return np.minimum(next_entries - term_ids * _STRIDE, _STRIDE // 2)

    def candidates(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (phrase, start) wherever every term is within `slop` of its expected position."""
        rarity_order = np.argsort(self.counts[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), rarity_order[:, 0]]
        phrase_ids = np.repeat(np.arange(len(phrases)), self.counts[rarest_terms])
        anchors = (
            self.entries[
                concat_ranges(self.heads[rarest_terms], self.counts[rarest_terms])
            ]
            % _STRIDE
        )
        starts = anchors - rarity_order[phrase_ids, 0]
        for offsets in rarity_order.T[1:]:
            expected = starts + offsets[phrase_ids]
            in_window = (
                self.following(
                    phrases[phrase_ids, offsets[phrase_ids]], expected - slop
                )
                <= expected + slop
            )
            phrase_ids = phrase_ids[in_window]
            starts = starts[in_window]
        candidate_starts = np.maximum(starts[:, None] - np.arange(slop + 1), 0)
        return np.divmod(
            np.unique(phrase_ids[:, None] * _STRIDE + candidate_starts), _STRIDE
        )

    def matches(self, phrases: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Return (phrase, start, stop) matches for equal-length phrases, given as term ID rows."""
        phrase_ids, starts = self.candidates(phrases, slop)
        stops, next_stops = starts, starts + 1
        for term_ids in phrases.T:
            stops = self.following(term_ids[phrase_ids], stops) + 1
            next_stops = self.following(term_ids[phrase_ids], next_stops) + 1
        is_match = (stops - starts <= phrases.shape[1] + slop) & (stops < next_stops)
        return phrase_ids[is_match], starts[is_match], stops[is_match]


def _search_segment(
    segment: pa.RecordBatch,
    phrases: pa.Array,
    query_terms: pa.DictionaryArray,
    slop: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the matches in one index row. `query_terms` holds the flattened words of all phrases."""
    keys, doc_lengths = segment["documents"].flatten().flatten()
    doc_starts = np.cumsum(doc_lengths.to_numpy()) - doc_lengths.to_numpy()
    posting_lists = pa.ipc.open_stream(segment["postings"][0].as_buffer()).read_all()
    posting_lists = posting_lists.filter(
        pc.is_in(posting_lists["term"], query_terms.dictionary)
    )
    postings = _Postings(posting_lists)

    term_id_lookup = pc.index_in(
        query_terms.dictionary, posting_lists["term"].combine_chunks()
    ).fill_null(-1)
    term_ids = term_id_lookup.to_numpy().astype(np.int64)[
        query_terms.indices.to_numpy()
    ]
    phrase_lengths = pc.count_substring(phrases, " ").to_numpy() + 1
    for length in np.unique(phrase_lengths):
        phrase_terms = term_ids[
            np.repeat(phrase_lengths == length, phrase_lengths)
        ].reshape(-1, length)
        has_all_terms = (phrase_terms >= 0).all(axis=1)
        phrase_terms = phrase_terms[has_all_terms]
        phrase_ids = np.flatnonzero(phrase_lengths == length)[has_all_terms]
        for chunk in chunk_by_size(
            postings.counts[phrase_terms].min(axis=1), CANDIDATE_BATCH_SIZE
        ):
            matched_indices, starts, stops = postings.matches(phrase_terms[chunk], slop)
            doc_indices, end_doc_indices = (
                np.searchsorted(doc_starts, [starts, stops - 1], "right") - 1
            )
            columns = {
                "key": keys.take(doc_indices),
                "phrase": phrases.take(phrase_ids[chunk][matched_indices]),
                "start": starts - doc_starts[doc_indices],
                "stop": stops - doc_starts[doc_indices],
                "extra_words": stops - starts - length,
            }
            yield pa.record_batch(columns).filter(doc_indices == end_doc_indices)


def _search_block(index_df: DataFrame, block_df: DataFrame, slop: int) -> DataFrame:
    phrases = block_df.toArrow()["phrase"].combine_chunks()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_terms = pc.split_pattern(phrases, " ").flatten().dictionary_encode()
        for segment in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            yield from _search_segment(segment, phrases, query_terms, slop)

    key_type = dict(get_indexed_documents(index_df).dtypes)["key"]
    schema = (
        f"key {key_type}, phrase string, start bigint, stop bigint, extra_words bigint"
    )
    return materialize(index_df.mapInArrow(search_partition, schema))


def find_phrases(
    index_df: DataFrame, phrases_df: DataFrame, slop: int = 0
) -> DataFrame:
    """Return (key, phrase, start, stop, extra_words) for every phrase match in a persisted index.

    Each `phrase` is a sequence of `words` joined by spaces; null and empty phrases never match. A
    match is a minimal span of one document that contains the words in order, with at most `slop`
    other words between them. It is exact if `extra_words` is 0. Positions are zero-based word
    offsets, and `stop` is exclusive.
    """
    phrases_df = phrases_df.select("phrase").dropna().distinct()
    num_blocks = (
        1
        + (phrases_df.agg(F.sum(octet_length("phrase"))).first()[0] or 0) // BLOCK_BYTES
    )
    block_dfs = (
        phrases_df.filter(pmod(xxhash64("phrase"), num_blocks) == i)
        for i in range(num_blocks)
    )
    return reduce(
        DataFrame.union,
        (_search_block(index_df, block_df, slop) for block_df in block_dfs),
    )

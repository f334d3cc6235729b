"""Score texts with a hidden Markov language model trained on the corpus.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Each hidden
state learns a normalized emission distribution over the vocabulary plus one unknown token.

The vocabulary grows with the corpus, so it and its emissions stay distributed. Only the head, a
bounded set of the most frequent tokens, is sent to all tasks. Texts are tokenized once, in large
groups called lots. Each lot requests each of its distinct tokens only once, so frequent words do
not cause key skew. Lots are processed in up to two sequential waves, so that only one wave's
shuffle data is on disk at a time.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.functions.numbers import MIB
from airledger.llm import arrays, token_blocks
from airledger.llm.frames import ScratchStorage, small_buffers
from airledger.llm.hmm import EMISSION_PRIOR, Batch, HiddenMarkovModel
from airledger.llm.texts import (
    TEXT_CHUNK_BYTES,
    Words,
    select_id_and_text,
    release_memory,
)
from airledger.llm.token_blocks import Row, decode_array
from airledger.session import cores, compute_num_tasks

# End-of-text token. A space cannot collide with any word.
END = " "
# Row of the head's emission matrix that holds the sum over all tail tokens.
RARE = 0

# Additive smoothing applied to every token count, including the unknown token.
_SMOOTHING = 0.5
_HEAD_TOKEN_BYTES = 64
_MIN_SYMBOL_COUNT = 5
_SEGMENT_TOKENS = 256
_TOKENS_AT_A_TIME = 1 << 17
_PORTIONS_SCORED_AT_A_TIME = 6
_REQUESTS_PER_BLOCK = 1 << 19
_REQUESTS_PER_TASK = 1 << 21
_MAX_WAVES = 2
_TEXT_BATCH_BYTES = 3 * MIB
_BATCH_BYTES = MIB // 2

# Limit the message size, as larger rows inflate executor heap and native buffer usage.
_TOKENS_PER_MESSAGE = 6_000

# Larger lots deduplicate more token requests. A task processes a lot's texts in chunks but keeps
# all its distinct tokens in memory, so each distinct token is assigned a fixed cost in bytes.
_LOT_BYTES, _DIFFERENT_TOKEN_BYTES = 64 * MIB, 28

# Transition and head counts are split across several blocks, with ids descending from this one.
_HEAD_BLOCK = -1

# A lot consists of text rows plus one listing row with its ``size`` distinct tokens.
_TEXTS = "lot long, doc_ids array<long>, symbols binary, codes binary, bounds binary, part int"
_LISTING = "size long, n_tokens long, tokens string, hashes binary, counts binary"


@dataclass(frozen=True)
class _TailEmissions:
    """Coefficients that map a tail token's total and per-state counts to emission probabilities."""

    per_count: np.ndarray
    per_emitted: np.ndarray

    def emission(self, counts: np.ndarray, emission_counts: np.ndarray) -> np.ndarray:
        return (
            counts[:, None] + _SMOOTHING
        ) * self.per_count + emission_counts * self.per_emitted


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: corpus totals, the most frequent tokens (``head``) and the HMM (``states``).

    ``blocks`` holds the full vocabulary and the tail emissions, partitioned into ``block_count``
    blocks that are processed by ``tasks`` tasks.
    """

    train_tokens: int
    distinct_tokens: int
    head: pa.Table
    states: HiddenMarkovModel
    blocks: DataFrame
    block_count: int
    tasks: int
    tail: _TailEmissions

    @property
    def rest(self) -> DataFrame:
        """Each tail ``token`` with its ``count`` and per-state emission counts."""
        state_cols = [f"state_{state}" for state in range(len(self.states.start))]
        head = F.broadcast(
            self.blocks.sparkSession.createDataFrame(self.head.select(["address"]))
        )
        return (
            token_blocks.explode_blocks(self.blocks, state_cols)
            .join(head, "address", "anti")
            .drop("address")
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the exact log10 probability of the full text, regardless of length, and
        ``base_score`` is its smoothed unigram baseline. ``n_known`` counts the tokens seen in
        training. A null text is treated as empty, leaving only the end token. Rows are scored
        independently, even if their ids are null or duplicated.
        """
        total = self.train_tokens + _SMOOTHING * (self.distinct_tokens + 1)
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        score_lot = functools.partial(_score_texts, total)
        num_states = len(self.states.start)
        with ScratchStorage() as scratch, ScratchStorage() as results:
            lots = _Lots.stored(_build_lots(docs, _build_document_rows), scratch)
            scratch.enter_context(small_buffers(docs.sparkSession, _BATCH_BYTES))
            num_replicas = max(
                1, round(lots.requests / self.block_count / _REQUESTS_PER_BLOCK)
            )
            requests = token_blocks.requests(lots.listings, self.block_count)
            routed = token_blocks.route_requests(
                self.blocks, requests, num_states, num_replicas
            )
            routed = scratch.stored(routed, "emissions", packed=True)
            model = replace(self, blocks=routed, tasks=max(self.tasks, lots.tasks))
            scores = [
                results.stored(
                    _map_lots(model, wave, lots.texts(wave), score_lot, schema),
                    "scores",
                )
                for wave in lots.waves
            ]
            results.pop_all()
        return functools.reduce(DataFrame.union, scores)


@dataclass(frozen=True)
class _Lots:
    """The materialized ``rows`` of all lots, their token ``listings`` and each wave's lot range."""

    rows: DataFrame
    listings: DataFrame
    n_tokens: int
    requests: int
    block_count: int
    tasks: int
    waves: list[range]

    @staticmethod
    def stored(rows: DataFrame, scratch: ScratchStorage) -> "_Lots":
        spark = rows.sparkSession
        with small_buffers(spark, _TEXT_BATCH_BYTES):
            rows = scratch.stored(rows, "lots", packed=True)
        listings = rows.where(F.col("size").isNotNull())
        aggs = map(
            F.zeroifnull,
            [F.sum("n_tokens"), F.sum("size"), F.max("size"), F.max("lot")],
        )
        n_tokens, num_requests, max_size, max_lot_id = listings.agg(*aggs).first()
        num_blocks = math.ceil(
            max(1, num_requests / _REQUESTS_PER_BLOCK, max_size / _TOKENS_PER_MESSAGE)
        )
        num_tasks = compute_num_tasks(spark, num_requests, _REQUESTS_PER_TASK)

        # Count messages in both directions. Up to one full block per core needs only one wave.
        num_waves = 2 * num_requests / _REQUESTS_PER_BLOCK / cores(spark)
        num_waves, splits = min(math.ceil(num_waves), _MAX_WAVES), []
        if num_waves > 1:
            quantiles = [i / num_waves for i in range(1, num_waves)]
            splits = listings.agg(F.percentile_approx("lot", quantiles)).first()[0]
        waves = [
            range(a + 1, b + 1)
            for a, b in itertools.pairwise(sorted({-1, *splits, max_lot_id}))
        ]
        return _Lots(
            rows, listings, n_tokens, num_requests, num_blocks, num_tasks, waves
        )

    def texts(self, wave: range) -> DataFrame:
        wave_rows = self.rows.where(F.col("lot").between(wave.start, wave.stop - 1))
        return wave_rows.select("size", *StructType.fromDDL(_TEXTS).names)


@dataclass(frozen=True)
class _LotVocabulary:
    """A lot's distinct tokens, with their ``rows`` in each block and their training ``counts``.

    ``in_head`` holds the indices of the head tokens, and ``symbols`` their ids in the head.
    """

    rows: dict[int, np.ndarray]
    counts: np.ndarray
    in_head: np.ndarray
    symbols: np.ndarray


def fit(
    docs: DataFrame, states: int = 16, iterations: int = 6, symbols: int = 16_383
) -> LanguageModel:
    """Count the tokens in all rows and train an HMM with ``states`` states using Baum-Welch.

    Each iteration aggregates the expected counts of all tokens across partitions. To bound memory,
    long texts are split into consecutive segments for training. At most ``symbols`` tokens are sent
    to all tasks, and the rest are joined. Rows are not deduplicated. With empty input, the
    vocabulary contains only the unknown token and every score is 0.
    """
    texts = docs.select(F.lit(None).alias("doc_id"), "text")
    with ScratchStorage() as scratch, ScratchStorage() as model_storage:
        with ScratchStorage() as lot_storage:
            lots = _Lots.stored(_build_lots(texts, _build_segment_rows), lot_storage)
            scratch.enter_context(small_buffers(docs.sparkSession, _BATCH_BYTES))
            model = _init_model(lots, states, symbols, model_storage)
            waves = {
                wave: scratch.stored(lots.texts(wave), "wave", packed=True)
                for wave in lots.waves
            }
        for _ in range(iterations):
            with model_storage.pop_all():
                model = _run_em_iteration(model, waves, model_storage)
        model_storage.pop_all()
    return model


def _init_model(
    lots: _Lots, states: int, symbols: int, storage: ScratchStorage
) -> LanguageModel:
    requests = token_blocks.requests(lots.listings, lots.block_count)
    blocks = storage.stored(token_blocks.build_blocks(requests, states), "emissions")
    frequent = token_blocks.explode_blocks(blocks, [], _MIN_SYMBOL_COUNT)
    frequent = frequent.where(F.octet_length("token") <= _HEAD_TOKEN_BYTES)
    head = frequent.orderBy(F.desc("count"), "token").limit(symbols).toArrow()

    vocab_size = token_blocks.count_distinct_tokens(blocks)
    smoothed = _smoothed_counts(head, lots.n_tokens, vocab_size)
    initial_hmm = HiddenMarkovModel.guess(smoothed / smoothed.sum(), states)
    tail = _TailEmissions(initial_hmm.emission[RARE] / smoothed[RARE], np.zeros(states))
    layout = blocks, lots.block_count, lots.tasks
    return LanguageModel(lots.n_tokens, vocab_size, head, initial_hmm, *layout, tail)


def _smoothed_counts(head: pa.Table, train_tokens: int, vocab_size: int) -> np.ndarray:
    smoothed = head["count"].to_numpy() + _SMOOTHING
    return np.insert(
        smoothed, RARE, train_tokens + _SMOOTHING * (vocab_size + 1) - smoothed.sum()
    )


def _run_em_iteration(
    model: LanguageModel, waves: dict[range, DataFrame], storage: ScratchStorage
) -> LanguageModel:
    """Run one Baum-Welch iteration over all lots, materializing the new blocks in ``storage``."""
    num_states = len(model.states.start)
    is_head = F.col("block") <= _HEAD_BLOCK
    e_step = functools.partial(_compute_expected_counts, model.tasks)
    with ScratchStorage() as scratch:
        terms = (
            _map_lots(model, wave, texts, e_step, token_blocks.TERMS_SCHEMA, "f4")
            for wave, texts in waves.items()
        )
        wave_sums = (
            token_blocks.sum_terms(df, num_states, model.tasks) for df in terms
        )
        stored_sums = [scratch.stored(df, "expected", packed=True) for df in wave_sums]
        expected = functools.reduce(DataFrame.union, stored_sums)
        counts = token_blocks.total(
            expected.where(is_head).toArrow(), model.states.counts_shape()
        )
        tail_counts = expected.where(~is_head)
        blocks = token_blocks.update_block_values(
            model.blocks, tail_counts, num_states, model.tasks
        )
        blocks = storage.stored(blocks, "emissions", packed=True)

    smoothed = _smoothed_counts(model.head, model.train_tokens, model.distinct_tokens)
    prior = EMISSION_PRIOR * (model.distinct_tokens + 1)
    total = smoothed.sum()
    state_totals = counts[1 + num_states :].sum(axis=0) + prior
    return replace(
        model,
        states=HiddenMarkovModel.from_counts(counts, prior * smoothed / total),
        blocks=blocks,
        tail=_TailEmissions(prior / total / state_totals, 1 / state_totals),
    )


def _tokenize(texts: pa.Array) -> Words:
    words = Words.split(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([END], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
    return Words(vocabulary, codes, words.bounds + np.arange(len(words.bounds)))


def _build_lots(docs: DataFrame, build_rows: Callable) -> DataFrame:
    """Tokenize documents into lot rows, whose ``symbols`` index into the lot's token listing.

    ``build_rows`` creates rows from the ids, symbols and bounds of a chunk of texts.
    """
    schema = StructType.fromDDL(f"{_TEXTS}, {_LISTING}")
    limit = _LOT_BYTES
    arrow_schema = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lots = itertools.groupby(
            _tokenize_chunks(batches, limit), lambda chunk: chunk[0]
        )
        for lot_id, (_, chunks) in enumerate(
            lots, TaskContext.get().partitionId() << 32
        ):
            for part, row in enumerate(_build_lot_rows(chunks, build_rows)):
                yield pa.RecordBatch.from_pylist(
                    [row | {"lot": lot_id, "part": part}], arrow_schema
                )
            release_memory()

    # A lot cannot span partitions, so coalesce small partitions.
    num_bytes = docs.agg(
        F.sum(F.octet_length(F.col("text").cast("string")) + len(END))
    ).first()[0]
    texts = select_id_and_text(docs).coalesce(
        compute_num_tasks(docs.sparkSession, num_bytes or 0, limit)
    )
    return texts.mapInArrow(encode, schema)


def _tokenize_chunks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[tuple[int, list, Words]]:
    """Yield the lot index, document ids and tokens for each chunk of texts."""
    processed_bytes = 0
    for batch in filter(len, batches):
        for rows in arrays.slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), TEXT_CHUNK_BYTES
        ):
            chunk = batch[rows]
            tokens = _tokenize(chunk["text"])
            yield processed_bytes // limit, chunk["doc_id"].to_pylist(), tokens
            processed_bytes += max(
                chunk.nbytes, len(tokens.vocabulary) * _DIFFERENT_TOKEN_BYTES
            )


def _build_lot_rows(
    chunks: Iterable[tuple[int, list, Words]], build_rows: Callable
) -> Iterator[dict]:
    _, doc_ids, tokenized = zip(*chunks)
    release_memory()
    encoded = pa.concat_arrays(
        [words.vocabulary for words in tokenized]
    ).dictionary_encode()
    merged_codes = encoded.indices.to_numpy()
    counts = np.concatenate(
        [
            np.bincount(words.codes, minlength=len(words.vocabulary))
            for words in tokenized
        ]
    )
    release_memory()
    positions, listing = token_blocks.listing(
        encoded.dictionary, np.bincount(merged_codes, counts)
    )
    yield listing | {"n_tokens": counts.sum()}
    ends = np.cumsum([len(words.vocabulary) for words in tokenized])
    for ids, words, symbols in zip(
        doc_ids, tokenized, np.split(positions[merged_codes], ends)
    ):
        yield from build_rows(ids, symbols.take(words.codes), words.bounds)


def _build_document_rows(
    doc_ids: list, symbols: np.ndarray, bounds: np.ndarray
) -> Iterator[dict]:
    yield {
        "doc_ids": doc_ids,
        "symbols": arrays.pack_ints(symbols),
        "bounds": bounds.tobytes(),
    }


def _build_segment_rows(
    _: list, symbols: np.ndarray, texts: np.ndarray
) -> Iterator[dict]:
    offsets = [
        np.arange(start, end, _SEGMENT_TOKENS)
        for start, end in itertools.pairwise(texts)
    ]
    bounds = np.concatenate([*offsets, texts[-1:]])
    for rows in arrays.slice_by_weight(np.diff(bounds), _TOKENS_AT_A_TIME):
        batch = Batch.of(symbols, bounds[rows.start : rows.stop + 1])
        yield {name: values.tobytes() for name, values in vars(batch).items()}


def _map_lots(
    model: LanguageModel,
    wave: range,
    texts: DataFrame,
    func: Callable,
    schema: str,
    dtype: str = "f8",
) -> DataFrame:
    """Apply ``func`` to each lot's HMM (with ``dtype`` emissions), vocabulary and text rows."""
    hmm = model.states
    tail = model.tail
    head = model.head["address"].combine_chunks()

    def build_lot_model(
        vocab_size: int, replies: Iterator[Row]
    ) -> tuple[HiddenMarkovModel, _LotVocabulary]:
        emission = arrays.aligned_zeros((vocab_size, len(hmm.start)), dtype)
        counts = np.empty(vocab_size, "i8")
        rows = {}
        offset = 0
        while offset < vocab_size:
            reply = next(replies)
            token_counts, emission_counts = token_blocks.decode_block(reply)
            rows[reply["block"].as_py()] = decode_array(reply["rows"], "i4").copy()
            counts[offset : offset + len(token_counts)] = token_counts
            emission[offset : offset + len(token_counts)] = tail.emission(
                token_counts, emission_counts
            )
            offset += len(token_counts)
        addresses = np.concatenate(
            list(itertools.starmap(token_blocks.addresses, rows.items()))
        )
        symbols = pc.index_in(addresses, head).fill_null(-1).to_numpy() + 1
        head_idx = np.flatnonzero(symbols != RARE)
        emission[head_idx] = hmm.emission[symbols[head_idx]]
        return replace(hmm, emission=emission), _LotVocabulary(
            rows, counts, head_idx, symbols[head_idx]
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, rows in itertools.groupby(
            token_blocks.iter_rows(batches), lambda row: row["lot"]
        ):
            release_memory()
            yield from func(*build_lot_model(next(rows)["size"].as_py(), rows), rows)
        release_memory()

    # Sort so that a task streams each lot in order: size row, replies, then text rows.
    replies_df = token_blocks.build_replies(model.blocks, wave, model.tasks)
    combined = texts.unionByName(replies_df, allowMissingColumns=True)
    ordered = combined.repartition("lot").sortWithinPartitions(
        "lot", F.desc("size"), "part", "block"
    )
    return ordered.mapInArrow(process_partition, schema)


def _decode_sequences(row: Row) -> tuple[np.ndarray, np.ndarray]:
    bounds = decode_array(row["bounds"], "i8")
    return arrays.unpack_ints(decode_array(row["symbols"], "u1"), bounds[-1]), bounds


def _decode_batch(row: Row) -> Batch:
    symbols = decode_array(row["symbols"], "i4")
    bounds = decode_array(row["bounds"], "i8")
    return Batch(
        symbols, decode_array(row["codes"], np.min_scalar_type(len(symbols))), bounds
    )


def _compute_expected_counts(
    head_blocks: int,
    model: HiddenMarkovModel,
    tokens: _LotVocabulary,
    texts: Iterator[Row],
) -> Iterator[pa.RecordBatch]:
    """Yield a lot's partial expected counts for its token blocks, the transitions and the head."""
    expected = model.expected_in(map(_decode_batch, texts))
    emission_offset = 1 + len(model.start)
    emission_counts = expected[emission_offset:]
    head_counts, emission_counts[tokens.in_head] = emission_counts[tokens.in_head], 0
    yield from token_blocks.build_term_batches(tokens.rows, emission_counts)

    counts = np.vstack(
        [
            expected[:emission_offset],
            emission_counts.sum(axis=0, dtype=float),
            head_counts,
        ],
        dtype="f4",
    )
    row_ids = np.concatenate(
        [
            np.arange(emission_offset),
            [emission_offset + RARE],
            emission_offset + tokens.symbols,
        ]
    )
    block_ids = _HEAD_BLOCK - row_ids % head_blocks
    rows = {
        block_id: row_ids[block_ids == block_id]
        for block_id in np.unique(block_ids).tolist()
    }
    yield from token_blocks.build_term_batches(
        rows, counts[np.argsort(block_ids, kind="stable")]
    )


def _score_texts(
    total: float, model: HiddenMarkovModel, tokens: _LotVocabulary, texts: Iterator[Row]
) -> Iterator[pa.RecordBatch]:
    is_known = tokens.counts > 0
    log_probs = np.log10(tokens.counts + _SMOOTHING) - math.log10(total)
    for rows in itertools.batched(texts, _PORTIONS_SCORED_AT_A_TIME):
        chunks = list(map(_decode_sequences, rows))
        lengths = np.concatenate([np.diff(bounds) for _, bounds in chunks])
        symbols = np.concatenate([chunk_symbols for chunk_symbols, _ in chunks])
        yield pa.record_batch(
            {
                "doc_id": pa.concat_arrays([row["doc_ids"].values for row in rows]),
                "n_tokens": lengths,
                "n_known": _sum_per_text(is_known, chunks, "i8"),
                "base_score": _sum_per_text(log_probs, chunks, "f8"),
                "score": model.log10_likelihoods(
                    symbols, arrays.lengths_to_bounds(lengths)
                ),
            }
        )


def _sum_per_text(
    values: np.ndarray, chunks: list[tuple[np.ndarray, np.ndarray]], dtype: str
) -> np.ndarray:
    """Sum the per-symbol ``values`` over each text."""
    sums = [
        np.add.reduceat(values.take(symbols), bounds[:-1], dtype=dtype)
        for symbols, bounds in chunks
    ]
    return np.concatenate(sums)

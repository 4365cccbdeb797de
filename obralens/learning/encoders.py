"""Text embedding encoders backed by a word vector table or a sentence model."""

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    explode,
    monotonically_increasing_id,
    size,
)

from obralens.functions.text import words
from obralens.operators.joins import lookup_join, salted_join
from obralens.operators.vectors import EMBEDDING_COLUMN, to_matrix, to_vectors
from obralens.session import get_shuffle_partitions
from obralens.sources.storage import checkpoint_reliably, read_file

# Broadcast threshold for word models, in vector elements (32 MB).
MAX_BROADCAST_ELEMENTS = 4_000_000

# Maximum sentence model file size. Every task loads the full model, so there is no fallback.
MAX_MODEL_BYTES = 2**30


class Encoder(Protocol):
    """Interface for text embedding models."""

    def encode(self, df: DataFrame, text_col: str, salt_col: str) -> DataFrame:
        """Add `embedding` for `text_col`; `salt_col` should vary across rows with the same text."""


class WordModel:
    """Embed text as the mean of its in-vocabulary word vectors, or null if there are none.

    A model within the size threshold is broadcast and applied map-side, once per distinct text in
    each batch. A larger model is joined to the words of the distinct texts. Both strategies add
    `n_known` as well as `embedding`.
    """

    def __init__(
        self, word_vectors: DataFrame, broadcast_threshold: int = MAX_BROADCAST_ELEMENTS
    ):
        self._vectors = word_vectors.select("word", EMBEDDING_COLUMN)
        vocab_size, dim = self._vectors.agg(
            count("*"), F.max(size(EMBEDDING_COLUMN))
        ).first()
        self._width = dim or 0
        self._broadcast = None
        if vocab_size * self._width <= broadcast_threshold:
            vector_table = self._vectors.toArrow().sort_by("word")
            matrix = to_matrix(
                vector_table[EMBEDDING_COLUMN].combine_chunks(), self._width
            )
            self._broadcast = word_vectors.sparkSession.sparkContext.broadcast(
                (vector_table["word"].combine_chunks(), np.ascontiguousarray(matrix.T))
            )

    def encode(self, df: DataFrame, text_col: str, salt_col: str) -> DataFrame:
        """Add `n_known` and `embedding` for `text_col`."""
        if self._broadcast is None:
            return _encode_distinct_texts(df, text_col, salt_col, self._encode_by_join)
        model = self._broadcast

        @arrow_udf("int")
        def count_known_words(texts: pa.Array) -> pa.Array:
            text_indices, _ = _lookup_word_indices(texts, model.value[0])
            return pa.array(np.bincount(text_indices, minlength=len(texts)), pa.int32())

        @arrow_udf("array<double>")
        def embed_texts(texts: pa.Array) -> pa.Array:
            codes = pc.binary_join(texts, " ").fill_null("").dictionary_encode().indices
            _, first_indices = np.unique(codes.to_numpy(), return_index=True)
            return _average_word_vectors(texts.take(first_indices), *model.value).take(
                codes
            )

        return df.withColumns(
            {
                "n_known": count_known_words(words(text_col)),
                EMBEDDING_COLUMN: embed_texts(words(text_col)),
            }
        )

    def _encode_by_join(self, texts_df: DataFrame, text_col: str) -> DataFrame:
        # Key exploded words by a surrogate id, since the text can be thousands of words long.
        texts_df = checkpoint_reliably(
            texts_df.withColumn("text_id", monotonically_increasing_id())
        )
        words_df = texts_df.select("text_id", explode(words(text_col)).alias("word"))
        mean_vector = array(
            *(avg(col(EMBEDDING_COLUMN)[i]) for i in range(self._width))
        )
        embeddings_df = (
            salted_join(words_df, self._vectors, ["word"], "text_id", how="inner")
            .groupBy("text_id")
            .agg(
                count("*").cast("int").alias("n_known"),
                mean_vector.alias(EMBEDDING_COLUMN),
            )
        )
        return (
            texts_df.join(embeddings_df, "text_id", "left")
            .fillna({"n_known": 0})
            .drop("text_id")
        )


class SentenceModel:
    """Embed distinct texts on the executors with a pretrained ONNX sentence model.

    The model takes `input_ids`, plus `attention_mask` and `token_type_ids` if it declares them, and
    outputs one vector per token. Text longer than `max_tokens` is split into windows, and its
    embedding is mean-pooled over all tokens. Requires `onnxruntime` and `tokenizers`.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_path: str,
        tokenizer_path: str,
        max_tokens: int = 256,
        windows_per_call: int = 64,
    ):
        files = [
            read_file(spark, path, MAX_MODEL_BYTES)
            for path in (model_path, tokenizer_path)
        ]
        self._files = spark.sparkContext.broadcast(files)
        self._max_tokens = max_tokens
        self._windows_per_call = windows_per_call

    def encode(self, df: DataFrame, text_col: str, salt_col: str) -> DataFrame:
        """Add `embedding` for `text_col`."""
        return _encode_distinct_texts(df, text_col, salt_col, self._encode_distinct)

    def _encode_distinct(self, texts_df: DataFrame, text_col: str) -> DataFrame:
        # Inference is expensive for its input size, so pin the partition count to avoid coalescing.
        n_partitions = get_shuffle_partitions(texts_df.sparkSession)
        return texts_df.repartition(n_partitions, text_col).withColumn(
            EMBEDDING_COLUMN, self._vector_of(text_col)
        )

    def _vector_of(self, text_col: str) -> Column:
        @arrow_udf("array<double>")
        def embed_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer, onnx_session = self._load()
            for batch in batches:
                yield self._mean_token_vectors(
                    batch.to_pylist(), tokenizer, onnx_session
                )

        return embed_batches(text_col)

    def _load(self):
        import onnxruntime
        import tokenizers

        model_bytes, tokenizer_bytes = self._files.value
        tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_bytes)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return tokenizer, onnxruntime.InferenceSession(model_bytes, options)

    def _windows(self, text: str, tokenizer) -> list[list[int]]:
        encoding = tokenizer.encode(text, add_special_tokens=False)
        if not encoding.ids:
            return []
        encoding.truncate(self._max_tokens - tokenizer.num_special_tokens_to_add(False))
        first_window = tokenizer.post_process(encoding)
        return [window.ids for window in (first_window, *first_window.overflowing)]

    def _mean_token_vectors(
        self, texts: list[str], tokenizer, onnx_session
    ) -> pa.ListArray:
        windows = [
            (i, ids)
            for i, text in enumerate(texts)
            for ids in self._windows(text, tokenizer)
        ]
        if not windows:
            return pa.nulls(len(texts), pa.list_(pa.float64()))
        # Batch windows of similar length together to reduce padding.
        text_indices, token_ids = zip(
            *sorted(windows, key=lambda window: len(window[1]))
        )
        batch_size = self._windows_per_call
        batches = (
            token_ids[i : i + batch_size] for i in range(0, len(token_ids), batch_size)
        )
        window_sums = np.concatenate(
            [_sum_token_vectors(batch, onnx_session) for batch in batches]
        )

        sums = np.zeros((len(texts), window_sums.shape[1]))
        np.add.at(sums, list(text_indices), window_sums)
        n_tokens = np.bincount(
            text_indices, [len(ids) for ids in token_ids], len(texts)
        )
        has_tokens = n_tokens > 0
        return to_vectors(sums[has_tokens] / n_tokens[has_tokens, None], has_tokens)


def _encode_distinct_texts(
    df: DataFrame,
    text_col: str,
    salt_col: str,
    encode_fn: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    embeddings_df = checkpoint_reliably(
        encode_fn(df.select(text_col).dropna().distinct(), text_col)
    )
    return lookup_join(df, embeddings_df, [text_col], salt_col)


def _lookup_word_indices(
    texts: pa.ListArray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and vocabulary index of each in-vocabulary word occurrence."""
    word_indices = pc.index_in(texts.flatten(), vocabulary)
    text_indices = pc.list_parent_indices(texts).filter(word_indices.is_valid())
    return text_indices.to_numpy(), word_indices.drop_null().to_numpy()


def _average_word_vectors(
    texts: pa.ListArray, vocabulary: pa.Array, matrix_columns: np.ndarray
) -> pa.ListArray:
    text_indices, word_indices = _lookup_word_indices(texts, vocabulary)
    # Sum in vocabulary order so the result is bitwise identical regardless of word order.
    order = np.argsort(word_indices)
    text_indices = text_indices[order]
    word_indices = word_indices[order]
    n_known = np.bincount(text_indices, minlength=len(texts))
    has_known_words = n_known > 0
    sums = np.empty((has_known_words.sum(), len(matrix_columns)))
    for i, column in enumerate(matrix_columns):
        sums[:, i] = np.bincount(text_indices, column[word_indices], len(texts))[
            has_known_words
        ]
    return to_vectors(sums / n_known[has_known_words, None], has_known_words)


def _sum_token_vectors(windows: tuple[list[int], ...], onnx_session) -> np.ndarray:
    lengths = np.array([len(window) for window in windows])
    mask = np.arange(lengths.max()) < lengths[:, None]
    token_ids = np.zeros(mask.shape, np.int64)
    token_ids[mask] = np.concatenate(windows)
    available_inputs = {
        "input_ids": token_ids,
        "attention_mask": mask.astype(np.int64),
        "token_type_ids": np.zeros_like(token_ids),
    }
    inputs = {
        spec.name: available_inputs[spec.name] for spec in onnx_session.get_inputs()
    }
    return (onnx_session.run(None, inputs)[0] * mask[:, :, None]).sum(
        axis=1, dtype=np.float64
    )

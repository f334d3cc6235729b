"""Queries that run each corpus operator on a full table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm import (
    chat,
    jaccard,
    language,
    language_model,
    neighbours,
    packing,
    quality,
    secret_scan,
    token_store,
)
from airledger.llm.tokens import resolve_tokenizer_path
from airledger.session import new_temp_path

STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
SEQUENCE_TOKENS = 4096


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``keep`` flag."""
    docs = table(spark, data_dir, "documents")
    return quality.classify(docs, quality.fit(docs))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the labels of two thirds of the corpus."""
    docs = table(spark, data_dir, "documents")
    held_out = _is_held_out(3)
    model = language.fit(docs.where(~held_out))
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), model.identify().alias("found")
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def grammar_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and checksum each one."""
    store_path = new_temp_path(spark, "token-store")
    tokenizer_path = resolve_tokenizer_path(STORE_TOKENIZER)
    token_store.write_tokens(
        table(spark, data_dir, "documents"), store_path, tokenizer_path, STORE_END_ID
    )
    return _with_checksum(token_store.read_documents(spark, store_path))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard.similarity_classes(table(spark, data_dir, "documents"))


def hidden_markov_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the corpus."""
    docs = table(spark, data_dir, "documents")
    held_out = _is_held_out(5)
    model = language_model.fit(docs.where(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    metric_cols = "n_tokens", "n_known", train_tokens, "base_score", "score"
    return model.score(docs).select("doc_id", held_out.alias("held_out"), *metric_cols)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in the training sequences."""
    return packing_plan(table(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents and return each piece's placement, with a checksum instead of token ids."""
    return packing.pack_pieces(
        _with_checksum(_tokenize_into_pieces(docs)), SEQUENCE_TOKENS
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Return the ``packing_plan`` rows with token ``ids``, for ``packing.assemble_sequences``."""
    return packing.pack_pieces(
        _tokenize_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids")),
        SEQUENCE_TOKENS,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-pattern matches."""
    docs = table(spark, data_dir, "documents")
    scanner = secret_scan.fit(secret_scan.generate_labelled_samples(docs))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = secret_scan.Span._fields
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        )
        return F.array_join(formatted, ",")

    known_kinds = list(secret_scan.KNOWN_SECRET_PATTERNS)
    return docs.select("doc_id", scanner.spans(with_names=True).alias("found")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.where("vec_id % 20 = 0"), 20
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash each one's turns and trainable text."""
    turns = chat.parse(F.when(F.col("is_whole"), F.col("text")))
    lines = F.expr(
        r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    )
    round_trip_cols = {
        "digest": F.sha2(F.array_join(lines, ""), 256),
        "reply": chat.trainable_text(),
    }
    examples_df = (
        chat.expand_conversations(conversations)
        .withColumn("turns", turns)
        .withColumns(round_trip_cols)
    )
    replies = F.sort_array(F.collect_list(F.struct("n_turns", "reply")))["reply"]
    return examples_df.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        F.sum(F.length("reply")).alias("loss_chars"),
        F.sha2(F.array_join(replies, ""), 256).alias("loss_sha256"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold of ``num_folds`` excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def _tokenize_into_pieces(docs: DataFrame) -> DataFrame:
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    return packing.split_into_pieces(
        docs, tokenizer_path, PACKING_END_ID, SEQUENCE_TOKENS
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")

"""Jobs that run each text operator on a directory of raw tables with production settings.

``documents`` has ``doc_id, text, lang, source, n_chars``; ``labels`` has ``doc_id, quality``; ``benchmark``
has ``item_id, text``; ``pages`` has ``page_id, url, html``; and ``conversations`` has ``conv_id, turn, role,
text``. Tokenizer files are loaded from ``$TOKENIZER_DIR`` unless an explicit path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from reelgrid.llm import (
    chat,
    decontamination,
    piece_counts,
    piece_encoding,
    quality_classifier,
    quality_rules,
    simhash,
    suffix_tree,
    token_shards,
    url_filter,
)
from reelgrid.llm.reading import read_texts
from reelgrid.llm.settings import (
    EOS_TOKEN_ID,
    MIN_QUALITY,
    SENTENCEPIECE_MODEL_FILE,
    URL_RULES,
    WORD_TOKENIZER_FILE,
    fit_quality_model,
    is_language_model_holdout,
    is_quality_model_holdout,
    get_tokenizer_path,
)
from reelgrid.runtime import resolve_output_folder
from reelgrid.sources.tables import read_table


def suffix_tree_scores(
    spark: SparkSession, data_dir: str, *, max_depth: int = 4
) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained on 6/7 of the corpus."""
    docs = read_texts(spark, data_dir)
    model = suffix_tree.fit(
        docs.filter(~is_language_model_holdout()),
        max_depth=max_depth,
        score_training=True,
    )
    return suffix_tree.score(
        docs, model, fitted_on=~is_language_model_holdout()
    ).select(
        "doc_id",
        is_language_model_holdout().alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "n_in_context",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = MIN_QUALITY
) -> DataFrame:
    """Predict each document's probability of being high quality with an additive model trained on 80% of the labels."""
    docs = read_texts(spark, data_dir)
    scored_df = quality_classifier.score(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        is_quality_model_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning digests of the token ids and decoded text."""
    docs = read_texts(spark, data_dir)
    return piece_encoding.encode(
        docs,
        model_path or get_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        with_decoded=True,
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the explicit rules, falling back to its URL template's junk rate."""
    is_junk = url_filter.looks_like_junk(col("html"))
    return url_filter.filter_urls(
        read_table(spark, data_dir, "pages"), is_junk, URL_RULES
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, *, max_edit_share: float = 0.15
) -> DataFrame:
    """Flag benchmark contamination per document, with the match count, closest item and its word edit distance."""
    docs = read_texts(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    leaks_df = decontamination.find_leaks(
        docs, benchmark, decontamination.SearchConfig(max_edit_share)
    )
    closest_match = get("leaks", 0)
    return leaks_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        closest_match["item_id"].alias("closest_item"),
        closest_match["edits"].alias("edits"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations that are not a prefix of a longer one as ChatML, with their training spans."""
    return chat.render_maximal_conversations(
        read_table(spark, data_dir, "conversations")
    )


def wavelet_token_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write token ids as wavelet-matrix shards and return each document's offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    shard_dir = resolve_output_folder(spark, output_dir)
    shards = token_shards.write_token_shards(
        docs,
        shard_dir,
        tokenizer_path or get_tokenizer_path(WORD_TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return shards.documents(packed=True).select(
        "doc_id",
        "start",
        (octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def simhash_components(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate component."""
    docs = read_texts(spark, data_dir)
    components_df = simhash.find_near_duplicate_components(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    return components_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def line_frequency_rules(
    spark: SparkSession, data_dir: str, *, max_documents: int = 10
) -> DataFrame:
    """Return each document's word and repetition counts, and whether it is kept after per-source boilerplate removal."""
    rules = quality_rules.QualityRules(max_documents=max_documents)
    return quality_rules.evaluate_rules(read_texts(spark, data_dir), rules)


def unigram_token_counts(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most probable unigram segmentation."""
    docs = read_texts(spark, data_dir)
    return piece_counts.count_pieces(
        docs, model_path or get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )

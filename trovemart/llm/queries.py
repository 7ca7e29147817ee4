"""Jobs that run each operator on the tables in a source directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemart.llm import licenses, merkle, packing, ranking, rules, toxicity, warc
from trovemart.llm.batches import read_source_table, text_bytes
from trovemart.llm.decontamination import mark_contaminated
from trovemart.llm.near_duplicates import group_near_duplicates
from trovemart.llm.repeats import MIN_WORDS, remove_repeats
from trovemart.llm.sharding import assign_shards
from trovemart.llm.token_files import read_token_files, write_token_files
from trovemart.llm.whitening import WhiteningModel, fit_whitening, whiten
from trovemart.operators.frames import create_small_df, union_all
from trovemart.operators.sizes import ensure_parallelism
from trovemart.sources.scratch import materialize, new_folder

SEQUENCE_TOKENS = 1024
# End-of-document token ids for token files and packed sequences.
FILE_END_ID, SEQUENCE_END_ID = 0, 2
# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3


def compressed_token_files(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all token ids to grammar-compressed files, then read back each document's position and checksum."""
    output_dir = output_dir or new_folder(spark, "tokens")
    write_token_files(
        read_source_table(spark, sf_dir, "documents"), output_dir, FILE_END_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(
    spark: SparkSession, sf_dir: str, quantile: float | None = None
) -> DataFrame:
    """Score every document's quality with a ranker trained with 20% of the labels held out."""
    docs = _read_texts(spark, sf_dir)
    held_out = _in_fold(0, of=5)
    ranker = ranking.train_on_labels(
        docs, _read_labels(spark, sf_dir, "quality").filter(~held_out)
    )
    scored = ranking.threshold_by_quantile(
        materialize(ranking.score_quality(docs, ranker).drop("text")), quantile
    )
    return scored.select(*_prediction_columns(held_out), "strength", "kept")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report each document's closest match."""
    marked = mark_contaminated(
        _read_texts(spark, sf_dir), read_source_table(spark, sf_dir, "benchmark")
    )
    return marked.select("doc_id", "contaminated", "n_items", "item_id", "similarity")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained with 25% of the labels held out."""
    docs = _read_texts(spark, sf_dir)
    held_out = _in_fold(2, of=4)
    model = toxicity.train_toxicity(
        docs, _read_labels(spark, sf_dir, "toxic").filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        *_prediction_columns(held_out),
        "evidence",
        F.size("passages").alias("n_passages"),
    )


def repeated_passage_removal(
    spark: SparkSession, sf_dir: str, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove all repeated passages, and report each document's removed word count and a hash of the remaining words."""
    kept_words = F.trim(
        F.regexp_replace(
            "kept_text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    cleaned = remove_repeats(_read_texts(spark, sf_dir), min_words)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256")
    )


def packed_sequences(
    spark: SparkSession, sf_dir: str, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each document piece to a training sequence and offset, with a checksum of its token ids."""
    pieces = packing.split_documents(
        _read_texts(spark, sf_dir), capacity, SEQUENCE_END_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def license_scan(
    spark: SparkSession, sf_dir: str, license_dir: str | None = None
) -> DataFrame:
    """Detect license texts and notices in each document, using the built-in licenses and those in ``license_dir``."""
    catalogue = licenses.builtin_catalogue(spark)
    if license_dir:
        catalogue = catalogue.unionByName(
            licenses.build_catalogue(licenses.read_licenses(spark, license_dir))
        )
    scanned = licenses.scan_licenses(_read_texts(spark, sf_dir), catalogue)
    license_names = F.expr("nullif(array_join(licenses, ' AND '), '') AS license")
    return scanned.select(
        "doc_id",
        license_names,
        F.size("licenses").alias("n_licenses"),
        "scope",
        "digest",
    )


def balanced_shards(spark: SparkSession, sf_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign every document a shard and slot, balancing the shards by size in bytes."""
    docs = read_source_table(spark, sf_dir, "documents")
    sharded = assign_shards(
        docs, n_shards, ["doc_id", F.crc32(text_bytes()).alias("text_crc32")]
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def near_duplicate_groups(
    spark: SparkSession,
    sf_dir: str,
    shingle_words: int = 3,
    min_similarity: float = 0.9,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents into connected components by the similarity of their shingle sets."""
    return group_near_duplicates(
        _read_texts(spark, sf_dir),
        shingle_words,
        min_similarity,
        count_links=count_links,
    )


def quality_rule_verdicts(
    spark: SparkSession, sf_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Store every document's quality metrics and failed rules, and apply the default policy."""
    evaluated = rules.apply_policy(
        rules.build_ledger(_read_texts(spark, sf_dir), ledger_dir)
    )
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = F.expr(f"failure_bits & {rules.BASE_POLICY.mask} != 0 AS base_failed")
    return evaluated.select(
        "doc_id", *measures, base_failed, "kept", "failure_bits", "policy", "reasons"
    )


def quality_rule_ablation(
    spark: SparkSession, sf_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report how many documents and words would be gained or lost by toggling each rule of each policy."""
    ledger = rules.build_ledger(_read_texts(spark, sf_dir), ledger_dir)
    reports = {
        version: rules.compute_rule_ablation(ledger, policy)
        for version, policy in rules.POLICIES.items()
    }
    return union_all(
        report.select(F.lit(version).alias("policy"), "*")
        for version, report in reports.items()
    )


def dataset_manifest(spark: SparkSession, sf_dir: str, manifest_dir: str) -> DataFrame:
    """Write a Merkle manifest of the documents, and report the leaf count per source with the root hash."""
    manifest = merkle.write_manifest(
        read_source_table(spark, sf_dir, "documents"), manifest_dir
    )
    return (
        manifest.leaves.groupBy("source")
        .count()
        .withColumn("root", F.lit(manifest.root).cast("string"))
    )


def manifest_verification(
    spark: SparkSession, sf_dir: str, manifest_dir: str
) -> DataFrame:
    """Verify every document against a stored manifest, returning its Merkle proof or, if it changed, the new root."""
    return merkle.verify_documents(
        merkle.Manifest.open(spark, manifest_dir),
        read_source_table(spark, sf_dir, "documents"),
    )


def manifest_comparison(spark: SparkSession, old_dir: str, new_dir: str) -> DataFrame:
    """List the rows added and removed between two stored manifests, without reading document text."""
    return merkle.compare_manifests(
        merkle.Manifest.open(spark, old_dir), merkle.Manifest.open(spark, new_dir)
    )


def whitened_embeddings(
    spark: SparkSession, sf_dir: str, n_components: int = 4
) -> DataFrame:
    """Whiten all embeddings, returning one row per vector and leading principal component.

    ``deviation`` grows quadratically with the number of vectors. It is null on 64-bit overflow, in which case only
    ``wide_deviation`` holds the value.
    """
    vectors = read_source_table(spark, sf_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    model = fit_whitening(vectors, n_components)
    explained_variance = F.posexplode(
        F.lit(model.explained.tolist()).cast("array<double>")
    ).alias("axis", "explained")
    return (
        whiten(vectors, model)
        .select("vec_id", "whitened", "deviation", explained_variance)
        .select(
            "vec_id",
            (F.col("axis") + 1).alias("component"),
            F.lit(model.n).cast("long").alias("n"),
            F.col("deviation").try_cast("long").alias("deviation"),
            F.get("whitened", "axis").alias("whitened"),
            "explained",
            F.lit(model.identity_error).alias("identity_error"),
            F.col("deviation").alias("wide_deviation"),
        )
    )


def whitening_model(
    spark: SparkSession, sf_dir: str, model_file: str, n_components: int = 4
) -> DataFrame:
    """Fit a whitening model on all embeddings, save it, and report each component's explained variance ratio."""
    model = fit_whitening(read_source_table(spark, sf_dir, "embeddings"), n_components)
    model.save(spark, model_file)
    return create_small_df(
        spark, enumerate(model.explained.tolist(), 1), "component int, explained double"
    )


def whitened_by_model(spark: SparkSession, sf_dir: str, model_file: str) -> DataFrame:
    """Whiten all embeddings with a saved model, so that results are comparable with earlier runs."""
    vectors = read_source_table(spark, sf_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    return whiten(vectors, WhiteningModel.open(spark, model_file)).drop("embedding")


def archived_pages(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back and report every record."""
    output_dir = output_dir or new_folder(spark, "archives")
    warc.write_warc(read_source_table(spark, sf_dir, "pages"), output_dir)
    pages = warc.resolve_revisits(warc.read_warc(spark, output_dir))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def archive_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Index each page's payload location in the WARC archives, sorted by URL so that lookups can skip most rows."""
    return warc.index_pages(spark, archive_dir).orderBy("url", "page_id")


def archive_lookup(spark: SparkSession, index_dir: str, url_prefix: str) -> DataFrame:
    """Fetch archived pages by URL prefix using a stored index, without scanning the archives."""
    return warc.fetch_pages(
        spark.read.parquet(index_dir).filter(F.col("url").startswith(url_prefix))
    )


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_source_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def _read_labels(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return read_source_table(spark, sf_dir, "labels").select(
        "doc_id", F.col(name).alias("label")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership using a deterministic hash of ``doc_id``. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _prediction_columns(held_out: Column) -> list[Column | str]:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]

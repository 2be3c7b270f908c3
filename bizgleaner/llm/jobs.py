"""Jobs over a folder of tables: each applies one operator to a whole table and digests its results.

Digests (hashes of spans, ids or texts) make large results comparable; the operators
themselves return the spans, ids and texts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizgleaner.llm import (
    bpe_words, collocations, decontamination, host_rules, license_index, merkle_manifest, quality_votes, secret_formats,
    simhash_anchors, suffix_dedup, token_files, toxicity, web_archives,
)
from bizgleaner.llm.labelled import sample_labels
from bizgleaner.llm.rows import annotate
from bizgleaner.session import scratch_dir

# Every fifth document by a checksum of its id is kept from training.
FOLDS = 5

# Least scores at which a document counts as good and as toxic.
GOOD, TOXIC = 0.3, 0.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "documents").select("doc_id", "text")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the pattern kinds, and all spans."""
    found = secret_formats.find_secrets(_texts(spark, folder), keep_text=False)
    base = F.filter("secret_spans", lambda s: ~s.startswith(secret_formats.INFERRED + ":"))
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s.startswith(kind + ":"))).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secret_formats.KINDS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join("secret_spans", ",").alias("spans"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a token-id file and a checksum of its ids, read back from the file."""
    path = scratch_dir(spark, "token-file")
    token_files.write_token_file(_texts(spark, folder), path, bpe_words.vocabulary_path(), end_id=2)
    return token_files.read_token_file(spark, path, digest=True)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = license_index.scan_licenses(_texts(spark, folder))
    phrases = [n.label for n in license_index.PHRASES]
    base = found.withColumn("base", F.filter("license_places", lambda p: p["label"].isin(phrases)))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.col(f"{places}.label"))), ",")
    return base.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"), labels("base").alias("base_labels"),
        labels("license_places").alias("labels"),
        F.coalesce(F.array_max("license_places.coverage"), F.lit(0.0)).alias("score"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, read back from ZIP-packed web archives that are written first."""
    target = scratch_dir(spark, "web-archives")
    target = target if "://" in target or target.startswith("file:") else f"file://{target}"
    archives = web_archives.write_archives(_table(spark, folder, "pages"), target)
    return web_archives.read_archives(archives, target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark's items."""
    found = decontamination.find_contamination(_texts(spark, folder), _table(spark, folder, "benchmark"), keep_text=False)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def host_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document with its own verdict and its host's."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return host_rules.apply_host_rules(docs).select("doc_id", *host_rules.STATISTICS, "base_failed", "kept")


def quality_voters(docs: DataFrame, labels: DataFrame) -> quality_votes.Voters:
    """Voters from the labelled documents that are not held out."""
    sample = sample_labels(docs, labels.where(~_held_out()), "quality", limit=quality_votes.LABELLED_ROWS)
    return quality_votes.fit_voters(sample)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by the votes of labelled ones."""
    docs = _texts(spark, folder)
    scored = quality_votes.score_quality(docs, quality_voters(docs, _table(spark, folder, "labels")), keep_text=False)
    return scored.select("doc_id", _held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= GOOD).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash_anchors.near_duplicates(_texts(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a lexicon learned from labelled ones."""
    docs, labels = _texts(spark, folder), _table(spark, folder, "labels")
    sample = sample_labels(docs, labels.where(~_held_out()), "toxic", limit=toxicity.LABELLED_ROWS)
    scored = toxicity.score_toxicity(docs, toxicity.learn_lexicon(sample), keep_text=False)
    return scored.select("doc_id", _held_out().alias("held_out"), F.col("toxicity_score").alias("score"),
                         (F.col("toxicity_score") >= TOXIC).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids and the text that they decode to, as hashes."""
    vocabulary = bpe_words.vocabulary_path()
    encoded = bpe_words.encode_documents(_texts(spark, folder), vocabulary)

    def prepare():
        decode = bpe_words.decoder(vocabulary)
        sha = lambda data: hashlib.sha256(data).hexdigest()

        def digest(column):
            rows = bpe_words.id_arrays(column)
            return [list(map(len, rows)), [sha(ids.astype("<u4").tobytes()) for ids in rows],
                    [sha(decode(ids.tolist()).encode()) for ids in rows]]

        return digest

    digests = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    return annotate(encoded, "token_ids", digests, prepare, keep_source=False, as_arrow=True)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a hash of what is left."""
    found = suffix_dedup.drop_repeats(_texts(spark, folder))
    removed = F.aggregate(F.zip_with("span_ends", "span_starts", lambda end, start: end - start),
                          F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("span_starts").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents"))


# Columns that a document's leaf of the manifest is made of.
MANIFEST_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf and proof in a Merkle tree by language, and how a changed document fails its proof.

    Documents whose id has a CRC-32 divisible by 7 are verified with ``n_chars`` one too high.
    """
    docs = _table(spark, folder, "documents")
    fields = {c: merkle_manifest.field_text(c) for c in MANIFEST_FIELDS}
    changed = docs.withColumn("_changed", F.col("n_chars") + 1)
    wrong = merkle_manifest.row_hash(list((fields | {"n_chars": merkle_manifest.field_text("_changed")}).values()))
    shown = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, wrong)
    proved = merkle_manifest.build_manifest(changed, "lang", "doc_id", MANIFEST_FIELDS, keep={"_shown": shown})
    proof = F.expr("array_join(transform(siblings, s -> cast(concat(s.before, s.after) as string)), '')")
    proved = proved.withColumn("_shown", F.coalesce("_shown", "leaf"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
        merkle_manifest.fold("_shown", "siblings").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))

"""Jobs of this subpackage: each takes a session and a tables folder and returns a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm import chat, decontamination, exact_dedup, language_cnn, language_model, license_notices, mixing, source_divergence, toxicity, turn_repair, url_filter
from clicktally.llm import near_copies as near
from clicktally.llm import personal_data as pii
from clicktally.llm.frames import in_fold, partitions
from clicktally.session import scratch_dir
from clicktally.sources.tables import read_table

#: Host, beginning of the path, verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def new_index(spark: SparkSession) -> exact_dedup.DigestIndex:
    """An empty digest index in the shared scratch folder, for a corpus that is deduplicated in one load. Its buckets follow the number of shuffle partitions."""
    buckets = max(64, partitions(spark) // 4)
    return exact_dedup.DigestIndex(spark, scratch_dir(spark, "digest-index"), f"digest_index_{uuid.uuid4().hex[:12]}", buckets)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which row of its text stays and how many rows share the text."""
    return exact_dedup.find_copies(read_table(spark, folder, "documents"), new_index(spark))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes, and at which position of training."""
    mix = mixing.mix(read_table(spark, folder, "documents"))
    return mix.withColumn("position", F.get("placements", F.lit(0)).position)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read the formatted text back and return digests of what it holds."""
    chats = chat.format_chats(turns)
    back, learned = chat.read_chats(F.col("formatted")), chat.learned_text(F.col("segments"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.select("conv_id", "valid", "formatted", back.alias("turns"), learned.alias("learned")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block the address of every page."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out from training."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold(F.col("doc_id"), 5, 0)
    model = toxicity.learn(docs, read_table(spark, folder, "labels").where(~held_out))
    scores = toxicity.score_texts(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of the labels is held out from training."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold(F.col("doc_id"), 3, 1)
    network = language_cnn.train(language_cnn.labelled_snippets(docs.where(~held_out)))
    return language_cnn.predict_languages(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, folder, "documents")
    found = pii.find_personal_data(docs, pii.learn(pii.vote_patterns(docs)))
    place = lambda s: F.concat_ws(":", s.kind, s.start, s.end)
    base = F.filter("spans", lambda s: s.kind.isin(*pii.BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in pii.KINDS]
    digest = F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256")
    return found.select("doc_id", *counts[:4], digest, F.array_join(F.transform("spans", place), ",").alias("spans"), *counts[4:])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, whole or edited."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    return near.find_groups(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents under a model of six sevenths of them."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold(F.col("doc_id"), 7, 2)
    scores = language_model.score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repaired_chats(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text for each of the conversations (``conv_id``), also those without any turn left."""
    report = turn_repair.repair_report(turns)
    every = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    rest = [F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")]
    return every.join(report, every.id.eqNullSafe(report.conv_id), "left").select(F.col("id").alias("conv_id"), *counts, *rest)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses every document names or quotes, and where its first and last license phrase begin."""
    found = license_notices.find_notices(read_table(spark, folder, "documents"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        listed(F.col("phrases.label")).alias("base_labels"),
        listed(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.similarity"), F.lit(0.0))).alias("score"),
        "notices",
    )


def source_divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ from one another, and the terms that set each apart."""
    return source_divergence.compare_sources(read_table(spark, folder, "documents"))

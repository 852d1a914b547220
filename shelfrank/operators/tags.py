"""TF-IDF features of the catalog's tags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import hash_bucket, tag_words
from shelfrank.functions.vectors import safe_divide
from shelfrank.operators.skew import salted_join
from shelfrank.scratch import materialize

# The default number of hash buckets, and the bucket counts compared in the collision report.
NUM_BUCKETS = 189
BUCKET_COUNTS_TO_COMPARE = (189, 1_024, 16_384, 262_144)


def select_tag_texts(products: DataFrame) -> DataFrame:
    """Deduplicate to one ``tags`` string per product, taking the maximum so that the result is deterministic."""
    return products.groupBy("product_id").agg(
        F.coalesce(F.max("tags"), F.lit("")).alias("tags")
    )


def tokenize_tags(products: DataFrame) -> DataFrame:
    """Tokenize tags into one ``(product_id, words)`` row per product."""
    return select_tag_texts(products).select(
        "product_id", tag_words("tags").alias("words")
    )


def _explode_words(docs: DataFrame) -> DataFrame:
    return docs.select("product_id", F.explode("words").alias("word"))


def _count(docs: DataFrame) -> Column:
    return docs.agg(F.count("*")).scalar()


def idf(doc_frequency: Column, n_docs: Column) -> Column:
    """Return the smoothed inverse document frequency, which is 0 for a term that appears in every document."""
    return F.log((n_docs + 1) / (doc_frequency + 1))


def hashed_term_frequencies(docs: DataFrame, n_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Return term frequencies as ``(product_id, bucket, tf)``. Words that collide are counted together."""
    bucket = hash_bucket("word", n_buckets).alias("bucket")
    return (
        _explode_words(docs).groupBy("product_id", bucket).agg(F.count("*").alias("tf"))
    )


def fit_frequencies(docs: DataFrame, n_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Return document frequencies as ``(bucket, df, n_docs, idf)`` for every bucket, including empty ones."""
    doc_frequencies = (
        hashed_term_frequencies(docs, n_buckets)
        .groupBy("bucket")
        .agg(F.count("*").alias("df"))
    )
    all_buckets = docs.sparkSession.range(n_buckets, numPartitions=1).select(
        F.col("id").cast("int").alias("bucket")
    )
    counts = (
        all_buckets.join(doc_frequencies, "bucket", "left")
        .fillna(0)
        .withColumn("n_docs", _count(docs))
    )
    return counts.withColumn("idf", idf(F.col("df"), F.col("n_docs")))


def update_frequencies(
    frequencies: DataFrame, removed: DataFrame, added: DataFrame, n_buckets: int
) -> DataFrame:
    """Incrementally update the output of ``fit_frequencies`` for removed and added documents."""
    doc_buckets = F.array_distinct(
        F.transform("words", lambda word: hash_bucket(word, n_buckets))
    ).alias("buckets")
    changes = materialize(
        removed.select(doc_buckets, F.lit(-1).alias("sign")).union(
            added.select(doc_buckets, F.lit(1))
        )
    )
    n_docs_delta = changes.agg(F.sum("sign")).first()[0] or 0
    bucket_deltas = (
        changes.withColumn("bucket", F.explode("buckets"))
        .groupBy("bucket")
        .agg(F.sum("sign").alias("more"))
    )
    count_updates = {
        "df": F.col("df") + F.coalesce("more", F.lit(0)),
        "n_docs": F.col("n_docs") + n_docs_delta,
    }
    updated = (
        frequencies.join(bucket_deltas, "bucket", "left")
        .withColumns(count_updates)
        .drop("more")
    )
    return updated.withColumn("idf", idf(F.col("df"), F.col("n_docs")))


def count_words_per_bucket(docs: DataFrame, n_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Return ``n_terms``, the number of distinct words, for each non-empty bucket."""
    vocabulary = _explode_words(docs).select("word").distinct()
    return vocabulary.groupBy(hash_bucket("word", n_buckets).alias("bucket")).agg(
        F.count("*").alias("n_terms")
    )


def _apply_idf(counts: DataFrame, term_col: str, frequencies: DataFrame) -> DataFrame:
    joined = salted_join(counts, frequencies.select(term_col, "idf"), [term_col])
    return joined.select(
        "product_id", term_col, "tf", (F.col("tf") * F.col("idf")).alias("weight")
    )


def _fit_and_apply_idf(counts: DataFrame, term_col: str, docs: DataFrame) -> DataFrame:
    frequencies = (
        counts.groupBy(term_col)
        .count()
        .withColumn("idf", idf(F.col("count"), _count(docs)))
    )
    return _apply_idf(counts, term_col, frequencies)


def compute_tfidf(
    docs: DataFrame, frequencies: DataFrame, n_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Compute TF-IDF rows ``(product_id, bucket, tf, weight)`` using previously fitted document frequencies."""
    return _apply_idf(hashed_term_frequencies(docs, n_buckets), "bucket", frequencies)


def compute_hashed_tfidf(
    products: DataFrame, n_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Compute TF-IDF as in ``compute_tfidf``, fitting document frequencies on the catalog itself."""
    docs = tokenize_tags(products)
    return _fit_and_apply_idf(hashed_term_frequencies(docs, n_buckets), "bucket", docs)


def compute_word_tfidf(products: DataFrame) -> DataFrame:
    """Compute TF-IDF rows ``(product_id, word, tf, weight)`` with one dimension per non-empty word."""
    docs = tokenize_tags(products)
    counts = (
        _explode_words(docs)
        .filter(F.col("word") != "")
        .groupBy("product_id", "word")
        .agg(F.count("*").alias("tf"))
    )
    return _fit_and_apply_idf(counts, "word", docs)


def to_sparse_unit_vectors(weights: DataFrame, id_col: str, term_col: str) -> DataFrame:
    """Aggregate positive weights into L2-normalized sparse vectors ``(id, terms, features)`` for search."""
    positive = weights.filter(F.col("weight") > 0)
    vectors = positive.groupBy(F.col(id_col).alias("id")).agg(
        F.sort_array(
            F.collect_list(F.struct(F.col(term_col).alias("term"), "weight"))
        ).alias("vector"),
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"),
    )
    features = safe_divide("vector.weight", F.col("length"))
    return vectors.select(
        "id", F.col("vector.term").alias("terms"), features.alias("features")
    )


def count_hash_collisions(
    docs: DataFrame, bucket_counts: Sequence[int] = BUCKET_COUNTS_TO_COMPARE
) -> DataFrame:
    """Count the colliding words and the products they affect for each bucket count."""
    product_words = materialize(_explode_words(docs).distinct())
    n_buckets = F.explode(F.lit(list(bucket_counts))).alias("n_buckets")
    word_buckets = product_words.select("word").distinct().select("word", n_buckets)
    word_buckets = word_buckets.withColumn(
        "bucket", hash_bucket("word", F.col("n_buckets"))
    )
    bucket_loads = word_buckets.groupBy("n_buckets", "bucket").agg(
        F.count("*").alias("load")
    )
    has_collision = F.col("load") > 1
    summary = bucket_loads.groupBy("n_buckets").agg(
        F.sum("load").alias("n_terms"),
        F.count("*").alias("used_buckets"),
        F.sum(F.when(has_collision, F.col("load"))).alias("colliding_terms"),
        F.max("load").alias("max_terms"),
    )

    colliding_words = salted_join(
        word_buckets,
        bucket_loads.filter(has_collision),
        ["n_buckets", "bucket"],
        "left_semi",
    )
    affected_products = (
        salted_join(product_words, colliding_words, ["word"])
        .select("n_buckets", "product_id")
        .distinct()
    )
    affected_counts = affected_products.groupBy("n_buckets").agg(
        F.count("*").alias("affected_products")
    )
    all_bucket_counts = docs.sparkSession.range(1, numPartitions=1).select(n_buckets)
    return (
        all_bucket_counts.join(summary, "n_buckets", "left")
        .join(affected_counts, "n_buckets", "left")
        .fillna(0)
    )
